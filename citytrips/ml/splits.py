"""Deterministic train/test splitting.

With ``rand`` or ``randomSplit``, a different file layout or a task retry can change a row's split.
Here a hash of the row's values selects a starting fold and its duplicates are assigned round-robin
from there, so a heavily duplicated trip is spread across splits. Only the duplicate count is needed,
so training and evaluation use *counted* rows: distinct rows with a ``copies`` column.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from citytrips.operators.copies import expand_copies
from citytrips.schemas import FEATURES, TARGET

SEED = 42
# Number of folds, one of which is held out as the test set.
HOLDOUT_FOLDS = 5


class TrainTestSplit(NamedTuple):
    """Counted rows for training (``fitted``) and evaluation (``held_out``)."""

    fitted: DataFrame
    held_out: DataFrame


def held_out_copies(
    fold: int = 0, folds: int = HOLDOUT_FOLDS, seed: int = SEED
) -> Column:
    """Return the number of a row's copies assigned to ``fold``. All folds sum to ``copies``."""
    fold_offset = f"pmod(xxhash64({seed}, {', '.join(FEATURES)}, {TARGET}), {folds})"
    return expr(f"(copies + pmod({fold_offset} + {fold}, {folds})) div {folds}")


def split_train_test(
    counts_df: DataFrame, fold: int = 0, folds: int = HOLDOUT_FOLDS
) -> TrainTestSplit:
    """Split counted rows by holding out one fold, by default the 20% test set."""
    test_copies = held_out_copies(fold, folds)
    split_counts = (col("copies") - test_copies, test_copies)
    return TrainTestSplit(
        *(counts_df.withColumn("copies", n).filter("copies > 0") for n in split_counts)
    )


def with_split(counts_df: DataFrame) -> DataFrame:
    """Expand to one row per copy, with ``split`` set to ``train`` or ``test`` as in ``split_train_test``."""
    expanded_df = expand_copies(counts_df.withColumn("_held_out", held_out_copies()))
    split = expr("if(copy <= _held_out, 'test', 'train')")
    return expanded_df.withColumn("split", split).drop("copy", "_held_out")
