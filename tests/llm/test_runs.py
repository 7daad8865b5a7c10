"""Tests for checkpointed runs: restarts, input changes and exported sequences."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, raise_error, when

import corpus_pipeline
from citytrips.llm.runs import RunCheckpoints


def never_called(*_):
    raise AssertionError("A finished step was computed again")


def test_restart_reruns_only_failed_step_and_input_change_invalidates_checkpoints(
    spark, tmp_path
):
    input_path = tmp_path / "input"
    input_path.write_text("first")
    args = spark, str(tmp_path / "output"), [str(input_path)]
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("stop")).otherwise(1)
    )
    RunCheckpoints(*args).step("early", lambda: spark.range(3))
    with pytest.raises(Exception, match="stop"):
        RunCheckpoints(*args).step("late", lambda: failing_df.toDF("id"))

    restarted = RunCheckpoints(*args)

    assert restarted.step("early", never_called).count() == 3
    assert restarted.step("late", lambda: spark.range(8)).count() == 8
    input_path.write_text("the second")
    assert RunCheckpoints(*args).step("early", lambda: spark.range(0)).count() == 0


def test_exported_sequences_contain_all_chunks_of_retained_documents(
    spark, smallest_dir, tmp_path, monkeypatch
):
    paths = corpus_pipeline.export(spark, smallest_dir, str(tmp_path))

    retained_docs, packing_plan, sequences = (
        spark.read.parquet(paths[name]).collect()
        for name in ("decontamination", "packing", "sequences")
    )
    token_ids = {
        sequence.sequence_id: np.array(sequence.ids, "<u4") for sequence in sequences
    }
    assert retained_docs and {chunk.doc_id for chunk in packing_plan} == {
        row.doc_id for row in retained_docs
    }
    assert sum(map(len, token_ids.values())) == sum(
        chunk.length for chunk in packing_plan
    )
    for chunk in packing_plan:
        assert (
            zlib.crc32(token_ids[chunk.sequence_id][chunk.offset :][: chunk.length])
            == chunk.ids_crc32
        )
    stub_stages = [(name, never_called) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    assert corpus_pipeline.export(spark, smallest_dir, str(tmp_path)) == paths
