"""Tests for the warehouse's database copy, which uses an embedded database in tests."""

import uuid

import pytest
from citytrips.plans import warehouse
from citytrips.schemas import DIMENSIONS, FACT
from citytrips.sources import database
from citytrips.sources.database import SETTING_PREFIX, configured_database
from tests.tables import MONDAY_NOON, SKIPPED_TIME, raw_trip, stored_trip


def test_reads_jdbc_url_and_credentials_from_config(spark, configure):
    # The URL and credentials are dummy test values.
    options = {
        "url": "jdbc:postgresql://db.invalid/trips",
        "user": "someone",
        "password": "made-up",
    }
    configure({SETTING_PREFIX + name: value for name, value in options.items()})

    with configured_database(spark) as db:
        assert options.items() <= (db.options | {"url": db.url}).items()


def test_rejects_embedded_database_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "is_local", lambda session: False)

    with pytest.raises(
        RuntimeError, match="all executors can reach"
    ), configured_database(spark):
        pass
