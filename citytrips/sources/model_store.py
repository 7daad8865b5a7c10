"""Storage for price models and their metrics, with a pointer to the serving model."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from citytrips.functions.money import format_dollars
from citytrips.runtime import create_literal_df
from citytrips.schemas import MODEL_METRICS
from citytrips.sources.layers import Layer
from citytrips.sources.versions import CommitLog, new_folder_name


class Metrics(NamedTuple):
    """A row of ``MODEL_METRICS``. The RMSE values are None if the test set is empty."""

    dataset_rows: int
    train_rows: int
    test_rows: int
    trees: int
    rmse: float | None
    baseline_rmse: float | None


class SavedModel:
    """The artifacts of one training run: a random forest model and its metrics."""

    def __init__(self, spark: SparkSession, store_path: str, name: str):
        self.spark, self.name = spark, name
        self.forest_path = f"{store_path}/{name}/forest"
        self._metrics = Layer(spark, f"{store_path}/{name}/metrics", MODEL_METRICS)

    def write_metrics(self, metrics: Metrics) -> None:
        """Save the model's metrics."""
        self._metrics.replace(create_literal_df(self.spark, [metrics], MODEL_METRICS))

    def metrics(self) -> DataFrame:
        """Read the saved metrics as a single-row DataFrame."""
        return self._metrics.read()

    def error_text(self) -> str:
        """Return the RMSE formatted in dollars, or ``N/A`` if it could not be measured."""
        return self.metrics().select(format_dollars("rmse")).first()[0] or "N/A"


class ModelStore:
    """A model registry with one folder per model and a commit log that tracks the serving model.

    Scoring therefore sees a complete model and its matching metrics even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._log = CommitLog(spark, path)

    @property
    def exists(self) -> bool:
        """Whether a model has been published."""
        return self._log.latest().number > 0

    def draft(self) -> SavedModel:
        """Return an empty draft with a unique path. It is not served until ``publish``."""
        return SavedModel(self.spark, self.path, new_folder_name())

    def publish(self, model: SavedModel) -> None:
        """Promote a fully written draft to the serving model."""
        self._log.commit(self._log.latest(), serving=model.name)

    def serving(self) -> SavedModel:
        """Return the latest published model. Raise ``FileNotFoundError`` if there is none."""
        name = self._log.latest().state.get("serving")
        if name is None:
            raise FileNotFoundError(
                f"No price model is saved at {self.path}: train one first"
            )
        return SavedModel(self.spark, self.path, name)
