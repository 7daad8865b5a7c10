"""Tests for the CLI, run against the shared test SparkSession."""

import re

import pytest
from pyspark.errors import AnalysisException

from citytrips import cli
from citytrips.schemas import RATE_CODES, ZONES
from citytrips.session import object_store_settings
from citytrips.sources.inputs import Inputs
from tests.compare import column_values


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()

    assert {"full_refresh", "stream_load_fact"} < cli.discover_jobs().keys()
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_prints_preview(run, odd_dir):
    assert "North" in run("trips_by_borough", "--data", odd_dir)


def test_job_accepts_options_and_writes_output(spark, run, odd_dir, tmp_path):
    output_path = str(tmp_path / "top")

    run(
        "top_routes_by_borough",
        "--data",
        odd_dir,
        "--per-borough",
        2,
        "--output",
        output_path,
    )

    assert set(column_values(spark.read.parquet(output_path), "place")) == {1, 2}


def test_strict_checks_fail_until_valid_model_is_trained(run, metered_dir, lake_dir):
    path_args = ("--data", metered_dir, "--lake", lake_dir)
    with pytest.raises(RuntimeError, match="fails these checks: model_exists"):
        run("check_price_model", *path_args, "--strict")

    assert "|    3|" in run(
        "train_price_model", *path_args, "--trees", 3, "--max-depth", 6
    )

    assert "false" not in run("check_price_model", *path_args, "--strict")


def test_quote_defaults_to_typical_distance_and_warns_on_atypical_distance(
    run, trained_lake
):
    default_output = run("quote", 161, 237, "--lake", trained_lake)
    atypical_output = run("quote", 161, 237, "--lake", trained_lake, "--distance", 60)

    assert re.fullmatch(
        r"\d+\.\d\d \$ for 2.5 miles \(model error: \d\.\d\d \$\)\n", default_output
    )
    assert atypical_output.endswith(
        "Atypical distance: this route takes 0.1 to 50.0 miles\n"
    )


def test_seed_writes_dimension_tables_and_fails_on_rerun(spark, run, tmp_path):
    lookup_path = tmp_path / "zones.csv"
    # The zones are synthetic test data.
    lookup_path.write_text(
        'LocationID,Borough,Zone\n1,Queens,"Quay, East"\n2,N/A,Outside\n'
    )

    run("seed", lookup_path, "--data", tmp_path)

    dimensions = Inputs(spark, tmp_path).dimensions()
    assert sorted(dimensions[ZONES].collect()) == [
        (1, "Quay, East", 3),
        (2, "Outside", None),
    ]
    assert sorted(column_values(dimensions[RATE_CODES], "rate_code_id")) == [
        1,
        2,
        3,
        4,
        5,
        6,
        99,
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("seed", lookup_path, "--data", tmp_path)


def test_object_store_settings_are_derived_from_endpoint_url():
    # The endpoint is a placeholder for this test.
    settings = object_store_settings("http://store.invalid:9000")

    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    with pytest.raises(ValueError, match="http or https"):
        object_store_settings("store.invalid")
