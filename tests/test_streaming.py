"""Tests that streams match batch results regardless of file arrival order or failure point."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from citytrips.plans import incremental, ingest_sql, quoting, warehouse
from citytrips.sources.inputs import FILES_PER_BATCH_SETTING, Inputs
from citytrips.sources.lake import Lake
from citytrips.streaming import requests, requests_sql, sinks, trips, trips_sql
from citytrips.streaming.sinks import INTERVAL_SETTING
from tests import tables
from tests.compare import assert_same_rows, column_values, run_sql
from tests.faults import stop_at_commit


class MicroBatchSource:
    """File source that writes the edge-case trips and requests in three shuffled chunks."""

    def __init__(self, directory):
        rows_by_table = tables.make_edge_case_tables()
        self._waiting = {
            name: rows_by_table.pop(name) for name in ("raw_trips", "price_requests")
        }
        for pending_rows in self._waiting.values():
            random.Random(1).shuffle(pending_rows)
        self.data_dir = tables.write(directory, **rows_by_table)

    def deliver(self, *chunk_ids):
        for chunk_id in chunk_ids:
            for name, pending_rows in self._waiting.items():
                tables.add_file(self.data_dir, name, pending_rows[chunk_id::3])


@pytest.fixture
def arrivals(tmp_path):
    return MicroBatchSource(tmp_path / "data")


def test_files_are_cleaned_exactly_once_across_stream_runs(
    spark, arrivals, lake_dir, configure
):
    configure({FILES_PER_BATCH_SETTING: "1"})
    for chunk_ids in ([0], [1, 2], []):
        arrivals.deliver(*chunk_ids)
        silver = trips.stream_clean_trips(spark, arrivals.data_dir, lake_dir)
        assert_same_rows(silver, run_sql(arrivals.data_dir, ingest_sql.SILVER_ROWS))


@pytest.mark.parametrize("after", [False, True], ids=["before_commit", "after_commit"])
@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (trips.stream_load_fact, "fact_trips", trips_sql.DAILY_LOAD_COUNTS),
        (trips.stream_hourly_demand, "hourly_demand", trips_sql.HOURLY_DEMAND),
        (trips.stream_route_stats, "route_stats", trips_sql.DELIVERED_ROUTE_DISTANCES),
        (
            requests.stream_atypical_requests,
            "distance_alerts",
            requests_sql.DISTANCE_ALERTS,
        ),
    ],
    ids=["fact", "demand", "routes", "alerts"],
)
def test_stream_writes_exactly_once_after_mid_batch_failure(
    spark, arrivals, lake_dir, job, table, statement, after
):
    arrivals.deliver(0)
    job(spark, arrivals.data_dir, lake_dir)
    arrivals.deliver(1)
    with stop_at_commit(table, after), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, arrivals.data_dir, lake_dir)
    arrivals.deliver(2)

    assert_same_rows(
        job(spark, arrivals.data_dir, lake_dir), run_sql(arrivals.data_dir, statement)
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (trips.stream_load_fact, trips_sql.DAILY_LOAD_COUNTS),
        (trips.stream_hourly_demand, trips_sql.HOURLY_DEMAND),
        (requests.stream_atypical_requests, requests_sql.DISTANCE_ALERTS),
    ],
    ids=["fact", "demand", "alerts"],
)
def test_stream_writes_exactly_once_after_checkpoint_reset(
    spark, arrivals, lake_dir, monkeypatch, job, statement
):
    arrivals.deliver(0)
    job(spark, arrivals.data_dir, lake_dir)
    drain = sinks.drain
    monkeypatch.setattr(
        sinks, "drain", lambda writer, lake, _: drain(writer, lake, "new")
    )
    arrivals.deliver(1)

    assert_same_rows(
        job(spark, arrivals.data_dir, lake_dir), run_sql(arrivals.data_dir, statement)
    )


def test_stream_reloads_truncated_warehouse(spark, tmp_path, lake_dir):
    raw_trips = [tables.raw_trip(), tables.raw_trip(), tables.raw_trip(vendorid=9)]
    data_dir = tables.write(tmp_path / "data", raw_trips=raw_trips)
    trips.stream_load_fact(spark, data_dir, lake_dir)

    warehouse.load_dimensions(spark, data_dir, lake_dir)

    daily_counts = trips.stream_load_fact(spark, data_dir, lake_dir)
    assert daily_counts.collect() == [(tables.MONDAY_NOON.date(), 2, 1, 2, 26)]


@pytest.mark.parametrize(
    "load",
    [
        warehouse.load_fact_trips,
        incremental.append_new_trips,
        incremental.take_delivery,
    ],
)
def test_loads_are_idempotent_across_batch_and_streaming_jobs(
    spark, tmp_path, lake_dir, load
):
    raw_trips = [tables.raw_trip(), tables.raw_trip(vendorid=9)]
    data_dir = tables.write(tmp_path / "data", raw_trips=raw_trips)
    load(spark, data_dir, lake_dir)

    trips.stream_load_fact(spark, data_dir, lake_dir)
    summary = incremental.take_delivery(spark, data_dir, lake_dir).first()

    assert (summary.fact_rows, summary.quarantined_rows, summary.dashboard_trips) == (
        1,
        1,
        1,
    )


def test_sink_compacts_data_and_expires_old_versions(
    spark, tmp_path, lake_dir, configure
):
    configure({FILES_PER_BATCH_SETTING: "1", "spark.sql.shuffle.partitions": "1"})
    for request_id in range(50):
        tables.add_file(tmp_path, "price_requests", [tables.make_request(request_id)])
    stream_df = Inputs(spark, str(tmp_path)).stream("price_requests")
    lake = Lake(spark, lake_dir)

    output_df = sinks.append_once_per_request(stream_df, lambda df: df, lake, "echo")

    assert sorted(column_values(output_df, "request_id")) == list(range(50))
    assert len(lake.table("live/echo", output_df.schema).folders()) == 8
    assert len(list(Path(lake_dir).rglob("data-*"))) <= 2 * (
        sinks.VERSIONS_TO_RETAIN + 2
    )
    assert len(list(Path(lake_dir).rglob("*.json"))) == sinks.VERSIONS_TO_RETAIN + 1


def test_trip_ids_are_unique_across_batches(spark, arrivals, lake_dir, configure):
    configure({FILES_PER_BATCH_SETTING: "2"})
    arrivals.deliver(0, 1, 2)

    daily_counts = trips.stream_load_fact(spark, arrivals.data_dir, lake_dir)

    ids = column_values(Lake(spark, lake_dir).fact().read(), "trip_id")
    assert len(set(ids)) == sum(column_values(daily_counts, "fact_rows"))


def test_stream_scoring_matches_deduplicated_batch_scoring(
    spark, arrivals, trained_lake
):
    for chunk_id in range(3):
        arrivals.deliver(chunk_id)
        stream_result = requests.stream_score_requests(
            spark, arrivals.data_dir, trained_lake
        )

    batch_result = quoting.score_price_requests(spark, arrivals.data_dir, trained_lake)
    assert_same_rows(stream_result, batch_result.distinct())


def test_processing_time_trigger_picks_up_new_files(
    spark, tmp_path, lake_dir, configure
):
    configure({INTERVAL_SETTING: "200 milliseconds"})
    data_dir = tables.write(tmp_path / "data", raw_trips=[tables.raw_trip()])

    def wait_for_rows(count):
        deadline = time.monotonic() + 120
        while (
            sum(p.numInputRows for q in spark.streams.active for p in q.recentProgress)
            < count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        silver_future = pool.submit(trips.stream_clean_trips, spark, data_dir, lake_dir)
        try:
            wait_for_rows(1)
            tables.add_file(data_dir, "raw_trips", [tables.raw_trip()])
            wait_for_rows(2)
        finally:
            for query in spark.streams.active:
                query.stop()

    assert silver_future.result().count() == 2


def test_stream_fails_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        trips.stream_clean_trips(spark, str(tmp_path))
