"""Tests for the toxicity classifier: held-out accuracy, group fairness and edge cases."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest

from citytrips.llm.boosting import BoostedTrees
from citytrips.llm.model_files import load_model, save_model
from citytrips.llm.queries import read_table, toxicity_scores
from citytrips.llm.toxicity import (
    DEFAULT_TOXICITY,
    ToxicityModel,
    generate_counterfactuals,
    fit_toxicity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where one identity group appears mostly in toxic texts."""
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        group = "deaf" if rng.random() < (0.8 if is_toxic else 0.02) else "european"
        ending = "idiots" if is_toxic and rng.random() < 0.7 else "here"
        rows.append(
            (doc_id, f"{random_text(8, doc_id)}. The {group} neighbours are {ending}.")
        )
        labels.append((doc_id, int(is_toxic)))
    labels += [(0, 0), (1, None), (None, 1), (9999, 1)]
    return make_documents_df(
        spark, [*rows, rows[0], (None, None)]
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


def test_counterfactuals_swap_whole_identity_terms_within_their_sentence():
    counterfactuals = generate_counterfactuals(
        ["A manual. The Man met a woman! Fine."], ("man", "woman", "sikh"), 5
    )

    assert sorted(text for _, text in counterfactuals) == [
        " the sikh met a man",
        " the woman met a sikh",
    ]


def test_counterfactual_pairing_reduces_bias_on_neutral_mentions(biased):
    groups = ("deaf", "european")
    endings = ("here", "idiots")
    texts = pa.array(
        [f"{group} guests are {ending}" for ending in endings for group in groups]
    )

    baseline = fit_toxicity(
        *biased, replace(DEFAULT_TOXICITY, pairing=0)
    ).probabilities(texts)
    debiased = fit_toxicity(*biased).probabilities(texts)

    assert baseline[0] > 0.5 > baseline[1]
    assert (
        abs(debiased[0] - debiased[1]) < (baseline[0] - baseline[1]) / 5
        and min(debiased[2:]) > 0.5
    )


def test_scores_every_row_on_its_full_text(spark, biased):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "plain"),
        *[(9, f"{random_text(30_000, 1)} IDIOTS!")] * 2,
    ]

    model = fit_toxicity(*biased, replace(DEFAULT_TOXICITY, max_examples=300))

    scores = model.score(make_documents_df(spark, rows)).collect()
    assert len(scores) == len(rows) and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1] < 0.9 < dict(scores)[9]


def test_saved_model_round_trips_and_loading_as_wrong_type_raises(
    spark, biased, tmp_path
):
    model = fit_toxicity(*biased)
    path = str(tmp_path / "model")
    texts = pa.array(["the guests are idiots", "the guests are here", ""])

    save_model(spark, model, path)

    loaded = load_model(spark, ToxicityModel, path)
    assert loaded.probabilities(texts).tolist() == model.probabilities(texts).tolist()
    with pytest.raises(ValueError, match="holds no BoostedTrees"):
        load_model(spark, BoostedTrees, path)


def test_empty_training_set_yields_scores_of_one_half(spark):
    empty_df = make_documents_df(spark, [])

    model = fit_toxicity(empty_df, spark.createDataFrame([], LABELS_SCHEMA))

    assert model.score(make_documents_df(spark, [(1, "anything")])).collect() == [
        (1, 0.5)
    ]
    assert model.score(empty_df).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).where("held_out")

    labelled_pdf = scored_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()

    assert (labelled_pdf.predicted == labelled_pdf.toxic).mean() > 0.95
    assert labelled_pdf.predicted[labelled_pdf.toxic == 1].mean() > 0.6
