"""Decide whether a newly trained model replaces the serving model."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from citytrips.ml.checks import check_model
from citytrips.ml.evaluation import errors_on
from citytrips.ml.model import PriceModel
from citytrips.runtime import run_concurrently, create_literal_df
from citytrips.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, build_schema
from citytrips.sources.model_store import ModelStore, SavedModel

COMPARISON_SCHEMA = build_schema(
    model=STRING,
    dataset_rows=BIGINT,
    test_rows=BIGINT,
    rmse=DOUBLE,
    checks_passed=INT,
    serving=BOOLEAN,
)


class _Evaluation(NamedTuple):
    dataset_rows: int
    test_rows: int
    rmse: float | None
    checks: list[bool]


def _evaluate_model(
    saved: SavedModel, held_out: DataFrame, measured: Collection[str]
) -> _Evaluation:
    model = PriceModel(saved.spark, saved.forest_path)
    metrics = saved.metrics().first()
    if saved.name in measured:
        test_count, rmse = metrics.test_rows, metrics.rmse
    else:
        test_count, (rmse,) = errors_on(held_out, model.prediction())
    check_results = [row.passed for row in check_model(saved.spark, model).collect()]
    return _Evaluation(metrics.dataset_rows, test_count, rmse, check_results)


def promote_if_better(
    store: ModelStore,
    candidate: SavedModel,
    held_out: DataFrame,
    measured: Collection[str] = (),
) -> DataFrame:
    """Evaluate the serving and candidate models on the same test set and return a comparison.

    The candidate is published only if it passes every check and has a strictly lower RMSE.
    ``held_out`` contains deduplicated rows with a ``copies`` count. ``measured`` names the models
    whose stored metrics were computed on those rows and can be reused.
    """
    models = (store.serving(), candidate)
    actions = [partial(_evaluate_model, saved, held_out, measured) for saved in models]
    current_eval, candidate_eval = run_concurrently(store.spark, actions)
    promoted = (
        all(candidate_eval.checks)
        and candidate_eval.test_rows > 0
        and candidate_eval.rmse < current_eval.rmse
    )
    if promoted:
        store.publish(candidate)
    rows = [
        (
            name,
            result.dataset_rows,
            result.test_rows,
            result.rmse,
            sum(result.checks),
            is_serving,
        )
        for name, result, is_serving in (
            ("current", current_eval, not promoted),
            ("candidate", candidate_eval, promoted),
        )
    ]
    return create_literal_df(store.spark, rows, COMPARISON_SCHEMA)
