"""Jobs of the form ``job(spark, data_dir)`` that run the text operators on Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from citytrips.llm.decontamination import flag_contaminated
from citytrips.llm.extraction import extract_main_text
from citytrips.llm.katz import encode_corpus, fit_katz
from citytrips.llm.line_templates import strip_template_lines
from citytrips.llm.packing import pack_documents
from citytrips.llm.partenum import similarity_components
from citytrips.llm.quality import evaluate_quality
from citytrips.llm.repeats import remove_repeats
from citytrips.llm.substrings import remove_repeated_passages
from citytrips.llm.toxicity import fit_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or dataset ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the URI of the tokenizer file in the local directory set by ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).absolute().as_uri()


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bytes_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Katz backoff model trained on six of seven folds."""
    corpus = encode_corpus(
        read_table(spark, data_dir, "documents"), training=~_in_fold(2, 7)
    )
    model = fit_katz(corpus)
    return model.score(corpus).select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    docs = read_table(spark, data_dir, "documents")
    return similarity_components(docs, shingle_words=3, threshold=0.9)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_path or default_tokenizer_path())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a toxicity model trained on four of five folds of ``labels``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.filter(~_in_fold(0, 5)))
    return model.score(docs).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def lines_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    stripped_df = strip_template_lines(read_table(spark, data_dir, "documents"))
    return stripped_df.withColumn("n_dropped", size("dropped_lines").cast("long"))


def words_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word spans that occur more than once."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality thresholds for its language and source."""
    evaluated_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "reasons")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each row of the ``pages`` table."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)
