"""Quality filters with adaptive thresholds per language and source.

An outlier in English news may be normal in German legal text or a maths forum. The first pass
therefore builds a quantile sketch of each signal per language and source, from which interquartile
range (IQR) bounds are derived. The second pass joins each document to its group's bounds. Quartiles
are robust as long as less than a quarter of a group has the same kind of defect, and unlike tail
quantiles they do not drop documents from a clean group.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    size,
    struct,
    try_divide,
    when,
)

from citytrips.llm.arrays import GOLDEN_RATIO_64, HashGroups, segment_ids, segment_sums
from citytrips.llm.frames import look_up, stage
from citytrips.llm.sketches import estimate_quantiles, build_sketches
from citytrips.llm.texts import Words, text_slices, full_window_starts, window_hashes
from citytrips.runtime import broadcast_if_small, spread

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Byte values included in each count. Each code point is counted once, at its leading byte.
BYTE_CLASSES = {
    "word_chars": bytes(
        b for b in range(256) if b >> 6 != 2 and chr(b) not in string.whitespace
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNT_COLUMNS = ("n_words", *BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")


class Signal(NamedTuple):
    """A ratio of two counts that indicates poor quality when high, or also low if ``two_sided``.

    ``least_spread`` is a floor on the IQR. It prevents, for example, a single digit from causing
    a rejection in a group where almost no documents contain digits.
    """

    count: str
    per: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "word_chars", 0.01),
    "punctuation": Signal("n_punctuation", "word_chars", 0.02),
    "capitals": Signal("n_capitals", "word_chars", 0.05),
    "digits": Signal("n_digits", "word_chars", 0.05),
    "repeated_lines": Signal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.1),
}


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, window_counts = full_window_starts(words.offsets, REPEAT_WINDOW)
    hashes = window_hashes(words.hashes(), REPEAT_WINDOW)[starts]
    groups = HashGroups(
        hashes + segment_ids(window_counts).view(np.uint64) * GOLDEN_RATIO_64
    )
    repeated_starts = starts[groups.spread(groups.sizes > 1)]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.offsets)


def count_texts(texts: pa.Array) -> pa.Array:
    """Return a struct of ``COUNT_COLUMNS`` for each text."""
    class_masks = np.array(
        [np.isin(np.arange(256), list(c)) for c in BYTE_CLASSES.values()], np.int64
    )
    batch_counts = [np.zeros((0, len(COUNT_COLUMNS)), np.int64)]
    for batch in text_slices(pa.table({"text": texts})):
        words = Words(batch["text"])
        text_bytes = np.split(words.data, words.byte_offsets[1:-1])
        class_counts = (
            np.array([np.bincount(text, minlength=256) for text in text_bytes])
            @ class_masks.T
        )
        line_counts = np.array([_line_counts(text.tobytes()) for text in text_bytes])
        batch_counts.append(
            np.column_stack(
                [words.counts, class_counts, line_counts, _count_repeated_words(words)]
            )
        )
    return pa.StructArray.from_arrays(
        list(np.concatenate(batch_counts).T), COUNT_COLUMNS
    )


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each input ``row`` with its ``group``, counts and ``base_failed`` flag."""
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    # Marked nondeterministic so Spark does not run it for both a filter and a later projection.
    count_udf = arrow_udf(count_texts, schema).asNondeterministic()
    group_key = struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    counts_df = spread(docs).select(
        struct("*").alias("row"),
        group_key.alias("group"),
        count_udf(col("text").cast("string")).alias("counts"),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return counts_df.select("row", "group", "counts.*").withColumn(
        "base_failed", base_failed
    )


def _signal_map() -> Column:
    ratios = [try_divide(signal.count, signal.per) for signal in SIGNALS.values()]
    return map_from_arrays(lit(list(SIGNALS)), array(*ratios))


def sketch_signals(docs: DataFrame) -> DataFrame:
    """Build a sketch per ``group`` and ``signal`` from the documents that pass the base rule.

    Sketches are mergeable: the union of sketches from several corpora describes the combined corpus.
    """
    passing_df = _compute_text_stats(docs).filter(~col("base_failed"))
    signals_df = passing_df.select(
        "group", explode(_signal_map()).alias("signal", "value")
    )
    return build_sketches(signals_df, ["group", "signal"], "value")


def compute_iqr_bounds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return a map from each signal to its ``low`` and ``high`` bounds, per ``group``.

    The bounds lie ``iqr_multiplier`` IQRs outside the quartiles. A source with fewer than
    ``min_documents`` in a language falls back to the quartiles of that language's merged sketches.
    """
    sketches = stage(sketches, "quality-sketches").withColumn(
        "language", struct("group.lang")
    )
    quartile_struct = struct("lower", "upper")
    group_quartiles = estimate_quantiles(
        sketches, ["language", "group", "signal"], lower=0.25, upper=0.75
    )
    lang_quartiles = estimate_quantiles(
        sketches, ["language", "signal"], lower=0.25, upper=0.75
    )
    lang_quartiles = lang_quartiles.select(
        "language", "signal", quartile_struct.alias("merged")
    )
    quartiles = when(col("n") >= min_documents, quartile_struct).otherwise(
        col("merged")
    )

    min_iqrs = lit([signal.least_spread for signal in SIGNALS.values()])
    min_iqr = map_from_arrays(lit(list(SIGNALS)), min_iqrs)[col("signal")]
    margin = iqr_multiplier * greatest(quartiles.upper - quartiles.lower, min_iqr)
    is_two_sided = col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.two_sided]
    )
    low = when(is_two_sided, quartiles.lower - margin).otherwise(0.0)
    entry = struct(
        "signal", struct(low.alias("low"), (quartiles.upper + margin).alias("high"))
    )
    joined_df = group_quartiles.join(lang_quartiles, ["language", "signal"])
    return joined_df.groupBy("group").agg(
        map_from_entries(collect_list(entry)).alias("fences")
    )


def _apply_quality_rules(docs: DataFrame, bounds: DataFrame | None) -> DataFrame:
    bounds = stage(
        compute_iqr_bounds(sketch_signals(docs)) if bounds is None else bounds,
        "quality-fences",
    )

    def is_outlier(name, value):
        return ~value.between(col("fences")[name].low, col("fences")[name].high)

    joined_df = look_up(
        _compute_text_stats(docs), bounds, "group", spread_by="row.doc_id"
    )
    evaluated_df = joined_df.withColumn(
        "reasons", map_keys(map_filter(_signal_map(), is_outlier))
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & (size("reasons") == 0))


def evaluate_quality(docs: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``reasons`` per row.

    ``docs`` must also have ``lang`` and ``source``, where null is a valid group key. ``bounds`` is
    the output of ``compute_iqr_bounds`` and is computed from ``docs`` by default. Groups without
    bounds are checked only against the base rule, which rejects texts under 50 words (including
    null and empty ones) and texts with more than half of their words in repeated trigrams.
    Bounds are inclusive and texts are never truncated. Duplicate rows are each counted and
    evaluated, regardless of id.
    """
    return _apply_quality_rules(docs, bounds).select(
        "row.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "reasons"
    )


def filter_by_quality(docs: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    return _apply_quality_rules(docs, bounds).filter("kept").select("row.*")
