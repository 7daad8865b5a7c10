"""Scalability tests: column pruning, predicate pushdown, join strategies, skew and checkpoints."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from citytrips import runtime
from citytrips.operators.copies import with_stable_key
from citytrips.operators.merging import compute_trip_upserts
from citytrips.plans import (
    dashboard,
    quality,
    quality_sql,
    quoting,
    quoting_sql,
    reporting,
    route_facts,
    route_facts_sql,
    training,
)
from citytrips.schemas import FACT, ROUTE_KEY
from tests.compare import assert_same_rows, column_values, run_sql
from tests.tables import make_df, stored_trip


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def large_tables(configure):
    """Simulate large tables by disabling broadcast joins and AQE partition coalescing."""
    configure(
        {
            runtime.BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def max_partition_fraction(df):
    sizes = column_values(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (dashboard.trips_by_borough, {"pu_location_id"}),
        (dashboard.trips_by_hour, {"pickup_datetime"}),
        (dashboard.price_density, {"total_amount"}),
        (route_facts.route_distance_stats, {*ROUTE_KEY, "trip_distance"}),
        (reporting.top_routes_by_borough, {*ROUTE_KEY, "total_amount"}),
    ],
)
def test_reports_scan_trips_once_with_column_pruning(
    spark, odd_dir, plan_of, job, columns
):
    plan = plan_of(job(spark, odd_dir))

    (read_schema,) = re.findall(
        r"trip_history\.parquet.*?ReadSchema: (\S+)", plan, re.DOTALL
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_training_set_pushes_down_filters_and_avoids_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(training.training_set(spark, odd_dir))

    assert "LessThanOrEqual(total_amount,200.0)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [route_facts.atypical_trips, quality.foreign_key_violations]
)
def test_small_lookups_are_broadcast(spark, odd_dir, plan_of, job):
    plan = plan_of(job(spark, odd_dir))

    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (route_facts.atypical_trips, route_facts_sql.ATYPICAL_TRIPS),
        (quality.foreign_key_violations, quality_sql.ORPHAN_KEYS),
        (quoting.form_inputs, quoting_sql.RESOLVED_FORMS),
    ],
    ids=["routes", "dimensions", "names"],
)
def test_large_lookups_use_shuffle_join_with_same_result(
    spark, odd_dir, plan_of, job, statement
):
    result = job(spark, odd_dir)

    assert "Broadcast" not in plan_of(result)
    assert_same_rows(result, run_sql(odd_dir, statement))


@pytest.mark.usefixtures("large_tables")
def test_stable_key_avoids_skew_on_heavily_duplicated_trip(spark):
    skewed_df = spark.range(600_000).selectExpr("if(id < 400000, 0, id) AS trip")

    assert max_partition_fraction(with_stable_key(skewed_df, "key")) < 0.2


@pytest.mark.usefixtures("large_tables")
def test_upsert_avoids_skew_on_heavily_duplicated_trip(spark):
    target_df = make_df(
        spark, "trip_history", [stored_trip(trip_id) for trip_id in range(4000)]
    )
    updates_df = make_df(
        spark, "trip_history", [stored_trip(0, total_amount=20.0)]
    ).drop("trip_id")

    upserts_df = compute_trip_upserts(target_df, updates_df)

    assert_same_rows(
        upserts_df.select(FACT.names),
        target_df.withColumn("total_amount", lit(20).cast("decimal(10,2)")),
    )
    assert max_partition_fraction(upserts_df) < 0.35


def test_materialize_uses_reliable_checkpoint_in_shared_dir(spark):
    checkpointed_df = runtime.materialize(spark.range(10))

    assert b"ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString()
    assert runtime.scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def mock_cluster_session(conf):
    """Return a mock SparkSession for a cluster, with a dummy master URL."""
    directory = conf.get("spark.checkpoint.dir")
    context = SimpleNamespace(
        master="spark://master.invalid", getCheckpointDir=lambda: directory
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        runtime.shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="all executors share"):
        runtime.shared_folder(mock_cluster_session({}))
