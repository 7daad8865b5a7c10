"""End-to-end tests for the refresh pipeline: reruns, failures and restarts."""

import pytest

from citytrips.plans.refresh import DATA_STAGES, RefreshPipeline, full_refresh
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from tests import tables
from tests.compare import assert_same_rows, column_values
from tests.faults import Stopped, stop_at_commit


def test_full_refresh_is_idempotent(spark, metered_dir, lake_dir, small_forest):
    first_run = full_refresh(
        spark, metered_dir, lake_dir, settings=small_forest
    ).toArrow()

    assert_same_rows(
        full_refresh(spark, metered_dir, lake_dir, settings=small_forest), first_run
    )
    assert (
        column_values(Lake(spark, lake_dir).read("model_checks"), "passed")
        == [True] * 5
    )


def test_resume_reruns_only_incomplete_stages(spark, metered_dir, lake_dir):
    inputs = Inputs(spark, metered_dir)
    lake = Lake(spark, lake_dir)
    RefreshPipeline(inputs, lake).run(["dimensions", "raw", "silver"])
    silver_files = set(lake.silver().read().inputFiles())
    with stop_at_commit("fact_trips", after=True), pytest.raises(Stopped):
        RefreshPipeline(inputs, lake).run(DATA_STAGES, resume=True)

    attempts = RefreshPipeline(inputs, lake).run(DATA_STAGES, resume=True)

    assert attempts == {
        "dimensions": 1,
        "raw": 1,
        "silver": 1,
        "fact": 3,
        "dashboard": 3,
    }
    assert set(lake.silver().read().inputFiles()) == silver_files
    assert lake.fact().read().count() == inputs.raw_trips().count()


def test_resume_starts_new_run_when_input_changes(spark, tmp_path, lake_dir):
    data_dir = tables.write(tmp_path / "data", raw_trips=[tables.raw_trip()])
    pipeline = RefreshPipeline(Inputs(spark, data_dir), Lake(spark, lake_dir))
    pipeline.run(["raw"])
    tables.add_file(data_dir, "raw_trips", [tables.raw_trip()])

    assert pipeline.run(["raw", "silver"], resume=True) == {"raw": 1, "silver": 1}
    assert pipeline.lake.silver().read().count() == 2


def test_stage_failure_fails_run_and_skips_downstream_stages(
    spark, empty_dir, tmp_path
):
    with pytest.raises(ValueError, match="no trips to fit"):
        full_refresh(spark, empty_dir, str(tmp_path))

    assert (tmp_path / "dashboard").exists() and not (
        tmp_path / "model_checks"
    ).exists()
    assert not Lake(spark, str(tmp_path)).models().exists


def test_dashboard_failure_fails_run_but_keeps_validated_model(
    spark, metered_dir, lake_dir, small_forest
):
    lake = Lake(spark, lake_dir)
    pipeline = RefreshPipeline(Inputs(spark, metered_dir), lake, small_forest)

    def fail_dashboard_stage(stage):
        if stage == "dashboard":
            raise Stopped(stage)

    with pytest.raises(Stopped):
        pipeline.run(on_start=fail_dashboard_stage)

    assert pipeline.statuses()["dashboard"] == "failed" and lake.models().exists
    assert column_values(lake.read("model_checks"), "passed") == [True] * 5
    attempts = pipeline.run(resume=True)
    assert [stage for stage, attempt in attempts.items() if attempt == 2] == [
        "dashboard"
    ]
