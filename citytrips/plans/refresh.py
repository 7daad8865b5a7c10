"""Resumable end-to-end pipeline from a raw delivery to chart datasets and a validated model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from citytrips.functions import money
from citytrips.ml.forest import DEFAULT_FOREST, ForestSettings, EmptyTrainingSetError
from citytrips.operators.cleaning import clean_and_flag
from citytrips.operators.tallies import union_by_name
from citytrips.plans import stages
from citytrips.runtime import run_concurrently, create_literal_df
from citytrips.schemas import BIGINT, STRING, build_schema
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from citytrips.sources.layers import copy_dataset
from citytrips.sources.versions import CommitLog

logger = logging.getLogger(__name__)

LOAD_STAGES = ("dimensions", "raw", "silver", "fact")
BRANCHES = (("dashboard",), ("train", "checks"))
DATA_STAGES = (*LOAD_STAGES, *BRANCHES[0])
ALL_STAGES = (*DATA_STAGES, *BRANCHES[1])
OUTCOME_SCHEMA = build_schema(
    broken_stage=STRING, stage=STRING, status=STRING, row_count=BIGINT
)

Hook = Callable[[str], None]


class RefreshPipeline:
    """Runs ``LOAD_STAGES``, then both ``BRANCHES`` concurrently. Each stage overwrites its output.

    A stage is finished only once it is recorded in the commit log, which happens after its output
    is written. Output from an unfinished stage is therefore never read, only overwritten.
    """

    def __init__(
        self, inputs: Inputs, lake: Lake, settings: ForestSettings = DEFAULT_FOREST
    ):
        spark = lake.spark
        self.inputs, self.lake = inputs, lake
        self._progress = CommitLog(spark, lake.path("_refresh"))
        self._recording = Lock()
        self._writers = {
            "dimensions": lambda: stages.write_dimensions(lake, inputs.dimensions()),
            "raw": lambda: copy_dataset(
                spark, inputs.path("raw_trips"), lake.path("raw")
            ),
            "silver": lambda: lake.silver().replace(clean_and_flag(lake.read("raw"))),
            "fact": lambda: stages.write_fact(
                lake, lake.dimensions(), inputs.delivered_files()
            ),
            "dashboard": lambda: stages.write_charts(
                lake, lake.fact().read(), lake.dimensions()
            ),
            "train": lambda: stages.train_and_publish_model(
                lake.models(), lake.silver().read(), settings
            ),
            "checks": lambda: stages.write_model_checks(lake),
        }

    def run(
        self,
        selected_stages: Sequence[str] = ALL_STAGES,
        resume: bool = False,
        on_start: Hook | None = None,
        on_written: Hook | None = None,
    ) -> dict[str, int]:
        """Run ``selected_stages`` and return the attempt number in which each stage finished.

        With ``resume``, stages already finished for the same delivery are skipped. ``on_start``
        is called before a stage writes its output, and ``on_written`` between the write and the
        commit. Both receive the stage name and can fail the stage by raising. A failure skips the
        downstream stages and is re-raised once the other branch has ended.
        """
        last_commit = self._progress.latest()
        delivery = self.inputs.delivery_name()
        if resume and last_commit.state.get("delivery") == delivery:
            self._progress.commit(
                last_commit, attempt=last_commit.state["attempt"] + 1, failed={}
            )
        else:
            self._progress.commit(
                last_commit, delivery=delivery, attempt=1, finished={}, failed={}
            )
        pending_stages = (
            set(selected_stages) - self._progress.latest().state["finished"].keys()
        )

        def run_sequentially(stage_names: Sequence[str]) -> None:
            for stage in filter(pending_stages.__contains__, stage_names):
                self._run_stage(stage, on_start, on_written)

        run_sequentially(LOAD_STAGES)
        run_concurrently(
            self.lake.spark, [partial(run_sequentially, branch) for branch in BRANCHES]
        )
        return self._progress.latest().state["finished"]

    def _run_stage(
        self, stage: str, on_start: Hook | None, on_written: Hook | None
    ) -> None:
        logger.info("Running stage %s", stage)
        try:
            if on_start:
                on_start(stage)
            self._writers[stage]()
            if on_written:
                on_written(stage)
        except Exception as error:
            logger.error("Stage %s failed: %r", stage, error)
            self._record(stage, "failed")
            raise
        self._record(stage, "finished")

    def _record(self, stage: str, outcome: str) -> None:
        with self._recording:
            last_commit = self._progress.latest()
            attempt_by_stage = last_commit.state[outcome] | {
                stage: last_commit.state["attempt"]
            }
            self._progress.commit(last_commit, **{outcome: attempt_by_stage})

    def statuses(self) -> dict[str, str]:
        """Return each stage's status after the last run: ``done``, ``failed`` or ``skipped``."""
        state = self._progress.latest().state
        return (
            dict.fromkeys(ALL_STAGES, "skipped")
            | dict.fromkeys(state["finished"], "done")
            | dict.fromkeys(state["failed"], "failed")
        )

    def row_count(self, stage: str) -> DataFrame:
        """Return a finished stage's output row count as a single-row DataFrame.

        For ``train``, this is the row count of the model's dataset.
        """
        if stage == "train":
            return (
                self.lake.models()
                .serving()
                .metrics()
                .selectExpr("dataset_rows AS row_count")
            )
        readers = {
            "dimensions": lambda: self.lake.dimensions().values(),
            "raw": lambda: [self.lake.read("raw")],
            "silver": lambda: [self.lake.silver().read()],
            "fact": lambda: [self.lake.fact().read()],
            "dashboard": lambda: self.charts().values(),
            "checks": lambda: [self.lake.read("model_checks")],
        }
        datasets = readers[stage]()
        return union_by_name(df.select() for df in datasets).agg(
            count("*").alias("row_count")
        )

    def charts(self) -> dict[str, DataFrame]:
        """Read the stored chart datasets, keyed by name."""
        return {name: self.lake.read(f"dashboard/{name}") for name in stages.CHARTS}


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    resume: bool = False,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Rebuild the dimensions, layers, fact table, charts and model, and summarize each dataset."""
    lake = Lake(spark, lake_dir)
    pipeline = RefreshPipeline(Inputs(spark, data_dir), lake, settings)
    pipeline.run(resume=resume)
    datasets = {
        **{dim.table: df for dim, df in lake.dimensions().items()},
        "raw": lake.read("raw"),
        "silver": lake.silver().read(),
        "fact": lake.fact().read(),
        "quarantine": lake.quarantine().read(),
        **pipeline.charts(),
        "metrics": lake.models().serving().metrics(),
        "checks": lake.read("model_checks"),
    }

    def summarize_dataset(name: str, df: DataFrame) -> DataFrame:
        trips = coalesce(F.sum("trips"), lit(0)) if "trips" in df.columns else lit(None)
        revenue = (
            money.total(money.cents("total_amount")) if name == "fact" else lit(None)
        )
        return df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            trips.alias("trips"),
            revenue.alias("revenue"),
        )

    return union_by_name(summarize_dataset(name, df) for name, df in datasets.items())


class _InjectedFailure(Exception):
    """Raised to simulate a stage failure."""


def _make_failure_hook(failing_stage: str) -> Hook:
    def inject_failure(stage: str) -> None:
        if stage == failing_stage:
            raise _InjectedFailure(stage)

    return inject_failure


def resume_refresh(
    spark: SparkSession, data_dir: str, stop_in: str = "fact"
) -> DataFrame:
    """Simulate a restart: fail after ``stop_in`` writes, resume, and count rows per stage.

    The simulation runs in a new directory. To resume a real refresh, call ``full_refresh`` with
    its ``lake_dir`` and ``resume=True``.
    """
    lake = Lake(spark)
    inputs = Inputs(spark, data_dir)
    with suppress(_InjectedFailure):
        RefreshPipeline(inputs, lake).run(
            DATA_STAGES, on_written=_make_failure_hook(stop_in)
        )
    resumed_pipeline = RefreshPipeline(inputs, lake)
    attempts = resumed_pipeline.run(DATA_STAGES, resume=True)
    return union_by_name(
        resumed_pipeline.row_count(stage).select(
            lit(stage).alias("stage"),
            lit(attempts[stage]).alias("finished_in"),
            "row_count",
        )
        for stage in DATA_STAGES
    )


def isolate_failed_branch(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Inject a failure into each branch in a separate run and report every stage's outcome.

    Each of the two runs uses a new directory.
    """

    def run_with_failure(failing_stage: str) -> list[tuple]:
        pipeline = RefreshPipeline(Inputs(spark, data_dir), Lake(spark), settings)
        with suppress(_InjectedFailure, EmptyTrainingSetError):
            pipeline.run(on_start=_make_failure_hook(failing_stage))
        statuses = pipeline.statuses().items()
        finished_stages = [stage for stage, status in statuses if status == "done"]
        row_counts = {
            stage: pipeline.row_count(stage).first()[0] for stage in finished_stages
        }
        return [
            (failing_stage, stage, status, row_counts.get(stage))
            for stage, status in statuses
        ]

    runs = run_concurrently(
        spark, [partial(run_with_failure, branch[0]) for branch in BRANCHES]
    )
    return create_literal_df(
        spark, [row for run in runs for row in run], OUTCOME_SCHEMA
    )
