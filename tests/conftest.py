import os
from pathlib import Path

import pytest

from citytrips.ml.forest import ForestSettings
from citytrips.plans.training import train_price_model
from citytrips.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with DST exposes unintended shifts in wall-clock times. Failed tasks retry once
    # to mimic a cluster. The JVM's optimizing JIT compiler isn't worth its cost on tiny tables.
    time_zone = "America/New_York"
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    derby_option = (
        f"-Dderby.stream.error.file={tmp_path_factory.mktemp('logs')}/derby.log"
    )
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone={time_zone} {jit_options} {derby_option}",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": time_zone,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("citytrips-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    previous = {}

    def override_conf(settings):
        for key, value in settings.items():
            previous.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic dataset with 24,000 raw trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small dataset consisting mostly of edge cases."""
    return tables.write(
        tmp_path_factory.mktemp("odd"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset with populated dimension tables but no trips, requests or forms."""
    return tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake_dir(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture(scope="session")
def small_forest():
    """Small forest settings for tests of the training workflow rather than model quality."""
    return ForestSettings(trees=4, max_depth=6)


@pytest.fixture(scope="session")
def metered_dir(tmp_path_factory):
    """Dataset with raw trips priced at $3 per mile and historical trips at $2 per mile."""
    history = enumerate(tables.metered_trips(1500, per_mile=2.0, seed=2))
    return tables.write(
        tmp_path_factory.mktemp("metered"),
        raw_trips=[tables.raw_trip(**trip) for trip in tables.metered_trips(3000)],
        trip_history=[tables.stored_trip(index, **trip) for index, trip in history],
    )


@pytest.fixture(scope="session")
def trained_lake(spark, sample_dir, tmp_path_factory):
    """Lake whose serving model is the full-size forest trained on ``sample_dir``."""
    lake_path = str(tmp_path_factory.mktemp("trained"))
    train_price_model(spark, sample_dir, lake_path)
    return lake_path
