"""Tests for the CLI, using the shared test SparkSession."""

from citytrips.llm import __main__ as command_line


def test_cli_writes_job_output(spark, smallest_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)

    command_line.main(
        ["quality_verdicts", "--data", smallest_dir, "--output", f"{tmp_path}/out"]
    )

    assert spark.read.parquet(f"{tmp_path}/out").count() == 200
