"""Tests that each corpus pipeline stage takes effect and that clean documents are retained."""

import corpus_pipeline
from citytrips.llm.frames import stage
from tests.compare import column_values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

BANNER = "Subscribe to our made-up newsletter today"
ITEM = random_text(30, "item")


def write_tables(spark, data_dir, rows):
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean = [(n, f"{random_text(200, n)}\n{BANNER}") for n in range(20)] + [
        (None, random_text(20_000, "long"))
    ]
    low_quality = [
        *enumerate(EDGE_CASE_TEXTS, start=30),
        (40, random_text(200, 40).upper().replace(" ", "!! ")),
    ]
    duplicates = [(50, f"{random_text(200, 3)} too"), clean[4]]
    contaminated = (60, f"{random_text(200, 60)} {ITEM}")
    data_dir = write_tables(
        spark, tmp_path, [*clean, *low_quality, *duplicates, contaminated]
    )
    outputs = [spark.read.parquet(f"{data_dir}/documents.parquet")]

    for name, transform in corpus_pipeline.STAGES:
        outputs.append(stage(transform(spark, outputs[-1], data_dir), name))

    expected_by_stage = [clean + duplicates + [contaminated]] * 2 + [
        clean + [contaminated],
        clean,
    ]
    for docs_df, rows in zip(outputs[1:-1], expected_by_stage, strict=True):
        assert docs_df.dtypes == outputs[0].dtypes
        assert sorted(map(repr, column_values(docs_df, "doc_id"))) == sorted(
            repr(row[0]) for row in rows
        )
    assert column_values(
        outputs[4].filter(f"contains(text, '{BANNER}')"), "doc_id"
    ) == [0]
    assert outputs[4].filter("n_chars != length(text)").isEmpty()
    assert set(column_values(outputs[5], "doc_id")) == {doc_id for doc_id, _ in clean}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
