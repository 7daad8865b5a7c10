"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
The first stage drops texts without words, and the third deduplicates rows. Rows with a null id,
language or source are processed normally, extra columns are preserved until packing, and empty
input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from citytrips.llm.decontamination import drop_contaminated
from citytrips.llm.frames import stage
from citytrips.llm.line_templates import drop_template_lines
from citytrips.llm.packing import build_sequences, pack_documents
from citytrips.llm.partenum import drop_near_duplicates
from citytrips.llm.quality import filter_by_quality
from citytrips.llm.queries import default_tokenizer_path, read_table
from citytrips.llm.runs import RunCheckpoints
from citytrips.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return filter_by_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop blank documents, and recompute ``n_chars`` if present."""
    stripped = drop_template_lines(docs).filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" not in docs.columns:
        return stripped
    return stripped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, str]:
    """Like ``run``, but retain each stage's output and also write token ids to ``sequences``.

    Returns the Parquet path of each output. Rerunning on the same files skips completed stages.
    """
    input_paths = [f"{sf_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    checkpoints = RunCheckpoints(spark, output_dir, input_paths)
    results = [read_table(spark, sf_dir, "documents")]
    for name, transform in STAGES:
        results.append(
            checkpoints.step(name, partial(transform, spark, results[-1], sf_dir))
        )
    *_, docs, plan = results
    checkpoints.step(
        "sequences", partial(build_sequences, docs, plan, default_tokenizer_path())
    )
    return {name: checkpoints.path(name) for name in (*dict(STAGES), "sequences")}


def main() -> None:
    """Export the corpus specified on the command line and print each output path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder that keeps the stages' results"
    )
    args = parser.parse_args()
    for name, path in export(build_session("corpus"), args.data, args.output).items():
        print(name, path)


if __name__ == "__main__":
    main()
