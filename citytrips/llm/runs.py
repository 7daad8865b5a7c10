"""Checkpoint the steps of a long-running job to Parquet so that it can resume after a restart."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from citytrips.llm.frames import STAGE_OPTIONS
from citytrips.sources import files


class RunCheckpoints:
    """Step checkpoints for a run over ``input_paths``, stored under ``checkpoint_dir``.

    Changing the input files starts a new run in a separate directory. Each attempt at a step
    writes to its own directory and is committed only once a ``.done`` marker points to it, so
    nothing is ever overwritten.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, input_paths: Sequence[str]
    ):
        self._spark = spark
        self._folder = f"{checkpoint_dir}/run-{'-'.join(files.fingerprint(spark, p) for p in input_paths)}"

    def path(self, name: str) -> str:
        """Return the Parquet directory of a completed step."""
        attempt_dir = files.read_text(self._spark, f"{self._folder}/{name}.done")
        return f"{self._folder}/{attempt_dir}"

    def step(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Load a step's checkpoint, calling ``compute`` to create it only if it does not exist."""
        if f"{name}.done" not in files.list_names(self._spark, self._folder):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            compute().write.options(**STAGE_OPTIONS).parquet(
                f"{self._folder}/{attempt_dir}"
            )
            files.create_text(self._spark, f"{self._folder}/{name}.done", attempt_dir)
        return self._spark.read.parquet(self.path(name))
