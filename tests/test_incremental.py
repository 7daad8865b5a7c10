"""Tests for reruns and incremental jobs against a lake populated by previous runs."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from citytrips.plans import dashboard, incremental, ingest, quoting, warehouse
from citytrips.schemas import ZONES
from citytrips.sources import deliveries
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from tests import tables
from tests.compare import assert_same_rows, column_values, to_records
from tests.faults import Stopped, stop_at_commit
from tests.tables import MONDAY_NOON, make_df, raw_trip, stored_trip

JULY = {"tpep_pickup_datetime": datetime(2025, 7, 1)}
AUGUST = {"tpep_pickup_datetime": datetime(2025, 8, 1)}
FACT_LOADS = [
    incremental.append_new_trips,
    incremental.upsert_corrected_trips,
    incremental.reload_fact_month,
    incremental.take_delivery,
]


@pytest.fixture
def data_dir(tmp_path):
    """Write four historical trips and a delivery with late, corrected, new and invalid trips."""
    history = [
        stored_trip(1, **JULY),
        stored_trip(2, **AUGUST),
        stored_trip(3, **AUGUST),
    ]
    history.append(stored_trip(4, vendorid=2, **AUGUST))
    delivery = [raw_trip(vendorid=2, **JULY), raw_trip(total_amount=20.0, **AUGUST)]
    delivery += [raw_trip(), raw_trip(pulocationid=77)]
    return tables.write(
        tmp_path / "data",
        trip_history=history,
        raw_trips=delivery,
        zone_changes=[
            (1, MONDAY_NOON, 77, "New Quay", 1),
            (2, MONDAY_NOON, 78, "Atlantis", 99),
        ],
    )


@pytest.fixture
def lake(spark, data_dir, lake_dir):
    """Return a lake seeded with the four historical trips."""
    seeded_lake = Lake(spark, lake_dir)
    seeded_lake.fact().adopt(Inputs(spark, data_dir).history())
    return seeded_lake


@pytest.mark.parametrize(
    "job",
    [
        ingest.land_raw_trips,
        ingest.clean_trips,
        ingest.backfill_silver_archive,
        warehouse.load_dimensions,
        warehouse.reconcile_load,
        incremental.refresh_route_stats,
        incremental.refresh_dashboard_counts,
        dashboard.build_dashboard,
    ],
)
def test_job_is_idempotent(spark, data_dir, lake_dir, job):
    first_result = job(spark, data_dir, lake_dir).toArrow()

    assert_same_rows(job(spark, data_dir, lake_dir), first_result)


@pytest.mark.parametrize("job", FACT_LOADS)
def test_fact_load_is_restartable_and_idempotent(spark, data_dir, lake, job):
    initial_df = lake.fact().read()
    with stop_at_commit("fact_trips"), pytest.raises(Stopped):
        job(spark, data_dir, lake.root)
    assert_same_rows(lake.fact().read(), initial_df)

    job(spark, data_dir, lake.root)
    first_load_df = lake.fact().read().drop("trip_id")
    job(spark, data_dir, lake.root)

    assert first_load_df.count() > initial_df.count()
    assert_same_rows(lake.fact().read().drop("trip_id"), first_load_df)


def test_upsert_rewrites_only_months_with_corrections(spark, data_dir, lake):
    july_files = set(lake.fact().read({202507}).inputFiles())

    merged_df = incremental.upsert_corrected_trips(spark, data_dir, lake.root)

    outcomes = merged_df.select("old_trip_id", "action", "total_amount").collect()
    assert Counter(outcomes) == {
        (1, "kept", Decimal(13)): 1,
        (2, "updated", Decimal(20)): 1,
        (3, "updated", Decimal(20)): 1,
        (4, "kept", Decimal(13)): 1,
        (None, "inserted", Decimal(13)): 2,
    }
    assert_same_rows(lake.fact().read(), merged_df.drop("old_trip_id", "action"))
    assert july_files < set(lake.fact().read().inputFiles())
    assert column_values(lake.quarantine().read(), "reasons") == ["unknown_pu_zone"]


def test_month_reload_does_not_rewrite_other_months(spark, data_dir, lake):
    july_files = lake.fact().read({202507}).inputFiles()

    incremental.reload_fact_month(spark, data_dir, lake.root, month="2025-08")

    assert lake.fact().read({202507}).inputFiles() == july_files
    assert sorted(column_values(lake.fact().read(), "total_amount")) == [13, 20]


def test_month_reload_quarantines_invalid_trips(spark, data_dir, lake):
    incremental.reload_fact_month(spark, data_dir, lake.root, month="2025-11")

    assert column_values(lake.quarantine().read(), "reasons") == ["unknown_pu_zone"]


def test_route_stats_update_without_history_or_accumulated_rounding_error(
    spark, tmp_path, lake_dir
):
    history = [stored_trip(1, trip_distance=0.02)]
    delivery = [raw_trip(trip_distance=0.01)]
    first_dir = tables.write(
        tmp_path / "first", trip_history=history, raw_trips=delivery
    )
    second_dir = tables.write(
        tmp_path / "second", raw_trips=[delivery[0] | {"vendorid": 2}]
    )
    assert column_values(
        incremental.refresh_route_stats(spark, first_dir, lake_dir), "avg_distance"
    ) == [0.02]

    (route,) = to_records(incremental.refresh_route_stats(spark, second_dir, lake_dir))

    assert (route["trips"], route["new_trips"], route["avg_distance"]) == (3, 1, 0.01)


@pytest.mark.parametrize(
    "job", [incremental.refresh_route_stats, incremental.refresh_dashboard_counts]
)
def test_each_file_is_counted_once_regardless_of_path_or_mtime(
    spark, tmp_path, lake_dir, job
):
    def refresh_and_count(data_dir):
        return sum(column_values(job(spark, data_dir, lake_dir), "trips"))

    inputs = {"trip_history": [stored_trip(1)], "raw_trips": [raw_trip(), raw_trip()]}
    original, moved = (
        tables.write(tmp_path / name, **inputs) for name in ("original", "moved")
    )
    assert refresh_and_count(original) == 3

    Path(original, "raw_trips.parquet", "part-0000.parquet").touch()
    assert (refresh_and_count(original), refresh_and_count(moved)) == (3, 3)

    tables.add_file(moved, "raw_trips", [raw_trip(vendorid=2)])
    assert refresh_and_count(moved) == 4

    tables.add_file(moved, "raw_trips", [raw_trip(vendorid=2)])
    assert (refresh_and_count(moved), refresh_and_count(original)) == (5, 5)


def test_second_identical_file_is_counted_even_if_its_key_sorts_first(
    spark, tmp_path, lake_dir, monkeypatch
):
    monkeypatch.setattr(
        deliveries, "FILE_KEY", "-bigint(substr(_metadata.file_name, 6, 4))"
    )
    data_dir = tables.write(tmp_path / "data", raw_trips=[raw_trip()])
    incremental.refresh_route_stats(spark, data_dir, lake_dir)

    tables.add_file(data_dir, "raw_trips", [raw_trip()])

    assert column_values(
        incremental.refresh_route_stats(spark, data_dir, lake_dir), "trips"
    ) == [2]


def test_single_correction_does_not_rewrite_other_days(spark, tmp_path, lake_dir):
    days = [{"tpep_pickup_datetime": datetime(2025, 8, day)} for day in (1, 2, 3)]
    history_df = make_df(
        spark, "trip_history", [stored_trip(n, **day) for n, day in enumerate(days)]
    )
    lake = Lake(spark, lake_dir)
    lake.fact().adopt(history_df.repartitionByRange(3, "pickup_datetime"))

    for day in days[:2]:
        old_files = set(lake.fact().read().inputFiles())
        trip_date = day["tpep_pickup_datetime"].date()
        (affected_file,) = lake.fact().read_days([trip_date]).inputFiles()
        corrections = [raw_trip(total_amount=20.0, **day)]
        data_dir = tables.write(tmp_path / str(trip_date), raw_trips=corrections)
        incremental.upsert_corrected_trips(spark, data_dir, lake_dir)
        assert old_files - set(lake.fact().read().inputFiles()) == {affected_file}

    assert column_values(lake.fact().read().orderBy("trip_id"), "total_amount") == [
        20,
        20,
        13,
    ]


def test_invalid_trip_is_quarantined_once_across_append_late_file_and_reload(
    spark, data_dir, lake
):
    incremental.append_new_trips(spark, data_dir, lake.root)
    late_trips = [
        raw_trip(vendorid=9, **JULY),
        *[raw_trip(tpep_pickup_datetime=None)] * 2,
    ]
    tables.add_file(data_dir, "raw_trips", late_trips)

    incremental.append_new_trips(spark, data_dir, lake.root)
    incremental.reload_fact_month(spark, data_dir, lake.root)

    reasons = Counter(column_values(lake.quarantine().read(), "reasons"))
    assert reasons == {"unknown_pu_zone": 1, "unknown_vendor": 1, "missing_time": 2}


def test_quarantined_trips_are_released_once_when_zone_is_added(
    spark, data_dir, lake_dir
):
    invalid = [raw_trip(pulocationid=77, vendorid=2**31), raw_trip(pulocationid=78)]
    tables.add_file(
        data_dir, "raw_trips", [raw_trip(pulocationid=77, total_amount=1.005), *invalid]
    )
    initial_df = warehouse.load_fact_trips(spark, data_dir, lake_dir)
    with stop_at_commit("fact_trips"), pytest.raises(Stopped):
        incremental.release_quarantined_trips(spark, data_dir, lake_dir)

    first_report = incremental.release_quarantined_trips(spark, data_dir, lake_dir)
    second_report = incremental.release_quarantined_trips(spark, data_dir, lake_dir)

    def get_monday_rows(report):
        return {
            row[1:] for row in report.collect() if row.pickup_date == MONDAY_NOON.date()
        }

    quarantined = {
        ("quarantined", reason, 1, None, None)
        for reason in ("integer_overflow", "unknown_pu_zone")
    }
    released = ("released", "unknown_pu_zone", 2, 2, Decimal("14.01"))
    assert get_monday_rows(first_report) == {
        ("kept", None, 1, 1, 13),
        released,
        *quarantined,
    }
    assert get_monday_rows(second_report) == {
        ("kept", None, 3, 3, Decimal("27.01")),
        *quarantined,
    }
    assert initial_df.exceptAll(Lake(spark, lake_dir).fact().read()).isEmpty()


@pytest.mark.parametrize("after", [False, True], ids=["before_commit", "after_commit"])
def test_tables_are_consistent_after_delivery_retry(
    spark, data_dir, empty_dir, lake, after
):
    incremental.take_delivery(spark, empty_dir, lake.root)
    with stop_at_commit("fact_trips", after), pytest.raises(Stopped):
        incremental.take_delivery(spark, data_dir, lake.root)

    summary = incremental.take_delivery(spark, data_dir, lake.root)

    assert summary.collect() == [(7, 7, 1, 1, 7, 2, 3, 7, 98)]


def test_aggregates_reflect_fact_changes_from_other_jobs(
    spark, data_dir, empty_dir, lake
):
    incremental.take_delivery(spark, empty_dir, lake.root)
    incremental.upsert_corrected_trips(spark, data_dir, lake.root)

    (summary,) = to_records(incremental.take_delivery(spark, empty_dir, lake.root))

    assert (summary["fact_rows"], summary["route_trips"], summary["revenue"]) == (
        6,
        6,
        92,
    )


@pytest.fixture
def scattered_dir(tmp_path):
    """Write 30 historical trips for one day and five for each of two days in another month."""
    days = [MONDAY_NOON] * 30 + [datetime(2025, 7, 1), datetime(2025, 7, 2)] * 5
    history = [
        stored_trip(n - 7, tpep_pickup_datetime=day) for n, day in enumerate(days)
    ]
    return tables.write(tmp_path / "scattered", trip_history=history)


def test_compaction_preserves_rows_and_removes_stale_files(
    spark, scattered_dir, lake_dir
):
    daily_stats = incremental.compact_fact_table(
        spark, scattered_dir, lake_dir, 20, appends=5
    )

    assert sorted(daily_stats.collect()) == [
        (date(2025, 7, 1), 5, 5, 10, 65, 5, 1),
        (date(2025, 7, 2), 5, 5, 10, 65, 5, 1),
        (date(2025, 11, 3), 30, 30, 60, 390, 5, 2),
    ]
    paths = sorted(Path(lake_dir).rglob("*"))
    assert Counter(path.suffix for path in paths).items() >= {
        (".parquet", 3),
        (".json", 1),
    }

    incremental.compact_fact_table(spark, scattered_dir, lake_dir, 20, appends=5)

    assert sorted(Path(lake_dir).rglob("*")) == paths
    assert_same_rows(
        Lake(spark, lake_dir).fact().read(), Inputs(spark, scattered_dir).history()
    )


@pytest.mark.parametrize("after", [False, True], ids=["before_commit", "after_commit"])
def test_interrupted_compaction_does_not_lose_data(
    spark, scattered_dir, lake_dir, after
):
    lake = Lake(spark, lake_dir)
    history_df = Inputs(spark, scattered_dir).history()
    lake.fact().adopt_in_parts(history_df, 3)
    snapshot_df = lake.fact().read()

    with stop_at_commit("fact_trips", after), pytest.raises(Stopped):
        incremental.compact_fact_table(spark, scattered_dir, lake_dir)
    assert_same_rows(lake.fact().read(), history_df)

    incremental.compact_fact_table(spark, scattered_dir, lake_dir)
    assert_same_rows(lake.fact().read(), snapshot_df)


def test_new_zone_unblocks_quarantined_trips_and_updates_reports(spark, data_dir, lake):
    incremental.append_new_trips(spark, data_dir, lake.root)
    assert lake.quarantine().read().count() == 1

    incremental.upsert_zones(spark, data_dir, lake.root)
    daily_stats = incremental.append_new_trips(spark, data_dir, lake.root)

    assert sum(column_values(daily_stats, "added_rows")) == 1
    assert lake.quarantine().read().count() == 0
    assert column_values(
        dashboard.trips_by_borough(spark, data_dir, lake.root), "trips"
    ) == [8]
    assert "New Quay" in column_values(
        quoting.zone_lookup(spark, data_dir, lake.root), "name"
    )


def test_append_after_full_load_creates_no_duplicates(spark, data_dir, lake):
    warehouse.load_fact_trips(spark, data_dir, lake.root)

    incremental.append_new_trips(spark, data_dir, lake.root)

    assert (lake.fact().read().count(), lake.quarantine().read().count()) == (3, 1)


def test_zone_upsert_is_idempotent(spark, data_dir, lake):
    first_result = incremental.upsert_zones(spark, data_dir, lake.root)

    second_result = incremental.upsert_zones(spark, data_dir, lake.root)

    assert set(column_values(second_result, "action")) == {"kept"}
    assert_same_rows(
        lake.dimension(ZONES).read(), first_result.drop("change_id", "action")
    )
    assert column_values(lake.read("quarantine/zone_changes"), "reason") == [
        "unknown_borough"
    ]


def test_loading_dimensions_resets_warehouse(spark, data_dir, lake):
    status_df = warehouse.load_dimensions(spark, data_dir, lake.root)

    assert lake.fact().read().count() == 0
    for dimension, df in lake.dimensions().items():
        loaded_df = status_df.filter(
            f"dimension = '{dimension.table}' AND status = 'loaded'"
        )
        assert sorted(column_values(df, dimension.key)) == sorted(
            column_values(loaded_df, "id")
        )
