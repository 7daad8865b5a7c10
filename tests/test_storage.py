"""Tests for lake layers, versioned tables and the fact table's surrogate keys."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from citytrips.plans import ingest
from citytrips.schemas import BIGINT, build_schema
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from citytrips.sources.layers import DeliveryLayer, copy_dataset
from citytrips.sources.versions import Batch
from tests import tables
from tests.compare import column_values
from tests.faults import Stopped, fail_first_task_attempts, stop_at_commit
from tests.tables import make_df, stored_trip

ID_SCHEMA = build_schema(id=BIGINT)
MARCH = datetime(2025, 3, 5)


@pytest.fixture
def lake(spark, lake_dir):
    return Lake(spark, lake_dir)


def new_trips(spark, count):
    return make_df(spark, "trip_history", [stored_trip(0)] * count).drop("trip_id")


def test_missing_input_fails_and_preserves_raw_layer(spark, odd_dir, lake, tmp_path):
    ingested_count = ingest.land_raw_trips(spark, odd_dir, lake.root).count()

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.land_raw_trips(spark, str(tmp_path / "absent"), lake.root)

    assert lake.read("raw").count() == ingested_count


@pytest.mark.parametrize("target", ["raw_trips.parquet", "raw_trips.parquet/copy", "."])
def test_copy_dataset_rejects_overlapping_paths(spark, tmp_path, target):
    tables.write(tmp_path, raw_trips=[tables.raw_trip()])

    with pytest.raises(ValueError, match="inside the other"):
        copy_dataset(
            spark, f"{tmp_path}/raw_trips.parquet", f"file://{tmp_path}/{target}"
        )


def test_layer_rejects_schema_mismatch(spark, lake):
    with pytest.raises(ValueError, match="takes struct<vendor_id:int"):
        lake.silver().replace(spark.range(3))


def test_delivery_overwrites_only_its_own_partition(spark, lake):
    layer = DeliveryLayer(spark, lake.path("numbers"), ID_SCHEMA)
    layer.put("first", spark.range(5))
    layer.put("007", spark.range(1))

    layer.put("first", spark.range(8, 9))

    assert sorted(layer.read().collect()) == [(0, "007"), (8, "first")]
    with pytest.raises(ValueError, match="cannot name a delivery"):
        layer.put("../elsewhere", spark.range(1))


def test_delivery_name_is_derived_from_input_files(spark, tmp_path):
    inputs = Inputs(spark, tables.write(tmp_path, raw_trips=[tables.raw_trip()]))
    name = inputs.delivery_name()
    assert inputs.delivery_name() == name

    tables.add_file(tmp_path, "raw_trips", [tables.raw_trip()])

    assert inputs.delivery_name() != name


def test_failure_before_commit_preserves_previous_version(spark, lake):
    lake.table("numbers", ID_SCHEMA).replace(spark.range(3))

    with stop_at_commit("numbers"), pytest.raises(Stopped):
        lake.table("numbers", ID_SCHEMA).replace(spark.range(10))

    assert lake.table("numbers", ID_SCHEMA).read().count() == 3


def test_reader_snapshot_is_isolated_from_overwrite(spark, lake):
    table = lake.table("numbers", ID_SCHEMA)
    snapshot = table.replace(spark.range(3))

    table.replace(snapshot.filter("id > 0"))

    assert (snapshot.count(), table.read().count()) == (3, 2)


def test_batch_append_is_idempotent(spark, lake):
    for batch_id in (0, 1, 1, 0):
        lake.table("numbers", ID_SCHEMA).append(
            spark.range(2), Batch("stream", batch_id)
        )

    assert lake.table("numbers", ID_SCHEMA).read().count() == 4


def test_concurrent_write_conflict_fails_second_writer(spark, lake):
    writer = lake.table("numbers", ID_SCHEMA)
    stale_writer = lake.table("numbers", ID_SCHEMA)
    writer.replace(spark.range(3))

    with pytest.raises(FileExistsError, match="another job"):
        stale_writer.replace(spark.range(10))

    assert lake.table("numbers", ID_SCHEMA).read().count() == 3


@pytest.mark.parametrize("held_ids", [[], [-7, 0], [1, 2, 50], [3, 2**63 - 1]])
def test_new_trip_ids_do_not_collide_with_existing_ids(spark, lake, held_ids):
    lake.fact().adopt(
        make_df(spark, "trip_history", [stored_trip(trip_id) for trip_id in held_ids])
    )

    for _ in range(2):
        lake.fact().append(new_trips(spark, 60))

    ids = set(column_values(lake.fact().read(), "trip_id"))
    assert len(ids) == len(held_ids) + 120 and ids >= set(held_ids)


def test_task_retries_do_not_drop_or_duplicate_trips(spark, lake):
    lake.fact().append(fail_first_task_attempts(new_trips(spark, 100)))

    ids = column_values(lake.fact().read(), "trip_id")
    assert len(ids) == len(set(ids)) == 100


def test_reading_one_month_prunes_other_partitions(spark, lake):
    trips = [stored_trip(1), stored_trip(2, tpep_pickup_datetime=MARCH)]
    lake.fact().adopt(make_df(spark, "trip_history", trips))

    march_df = lake.fact().read({202503})

    assert column_values(march_df, "trip_id") == [2]
    assert {Path(file).parent.name for file in march_df.inputFiles()} == {
        "month=202503"
    }
