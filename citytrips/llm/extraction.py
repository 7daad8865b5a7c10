"""Main-text extraction using gradient-boosted trees over each page's DOM nodes.

The model predicts whether each block element contains main text. Decoding then selects the
highest-scoring set of nodes in which every node's parent is also selected. As a result, a
high-scoring paragraph inside a rejected sidebar is dropped, while a low-scoring wrapper around a
high-scoring article is kept.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from citytrips.llm.arrays import segment_ids
from citytrips.llm.boosting import BoostedTrees, fit_trees
from citytrips.llm.dom import DomForest
from citytrips.llm.frames import stage
from citytrips.llm.layouts import SyntheticPage
from citytrips.llm.texts import build_binary_array, text_slices, flatten_to_bytes
from citytrips.runtime import task_slots

SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class ExtractorSettings:
    """Training settings. The model uses at most ``max_nodes`` nodes from up to ``max_pages`` pages.

    For unlabelled input, about ``layouts`` synthetic pages are also generated from the sample.
    """

    max_pages: int = 200
    layouts: int = 1000
    max_nodes: int = 60_000
    trees: int = 50
    depth: int = 5
    rate: float = 0.5


DEFAULT_EXTRACTOR = ExtractorSettings()


def decode(forest: DomForest, logits: np.ndarray) -> np.ndarray:
    """Return the node mask with the highest total logit that includes each selected node's parent."""
    gain = logits.copy()
    for level in reversed(forest.levels):
        np.add.at(gain, forest.parent[level], np.maximum(gain[level], 0))
    return np.isinf(forest.distance(gain <= 0))


def _blocks_per_page(forest: DomForest, node_mask: np.ndarray) -> list[list[str]]:
    block_mask = node_mask[forest.leaf].tolist()
    page_ranges = pairwise(forest.block_offsets)
    return [
        list(compress(forest.texts[start:end], block_mask[start:end]))
        for start, end in page_ranges
    ]


def _heuristic_main_blocks(forest: DomForest) -> list[str]:
    """Return the main blocks of a page with exactly one simple ``article``, else an empty list."""
    outside_boilerplate = np.isinf(
        forest.distance(forest.is_a("chrome") | (forest.clutter_hints > 0))
    )
    is_article = forest.is_a("article") & outside_boilerplate
    is_main = np.isfinite(forest.distance(is_article)) & outside_boilerplate
    if is_article.sum() != 1 or (is_main & forest.is_a("box", "header")).any():
        return []
    return _blocks_per_page(forest, is_main)[0]


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows by hash. Pre-filtering avoids sending ``size`` rows per task."""
    html_hash = pmod(xxhash64("html"), lit(1 << 62))
    fraction = min(4 * size / max(df.count(), 1), 1.0)
    prefiltered = df.filter(html_hash <= fraction * (1 << 62))
    return (df if prefiltered.isEmpty() else prefiltered).orderBy(html_hash).limit(size)


def label_pages(
    pages: DataFrame, settings: ExtractorSettings = DEFAULT_EXTRACTOR
) -> DataFrame:
    """Generate training examples (``html``, ``main_blocks``) from a sample of unlabelled pages."""
    htmls = pages.select(col("html").cast("string"))
    sample = stage(
        _sample_by_hash(htmls.filter(col("html") != ""), settings.max_pages),
        "sampled-pages",
    )
    layouts_per_page = -(-settings.layouts // max(sample.count(), 1))

    def generate_examples(batches):
        for html in (html for batch in batches for html in batch["html"].to_pylist()):
            forest, rng = DomForest([html]), Random(zlib.crc32(html.encode()))
            words = " ".join(forest.texts).split()
            # Pad small vocabularies with numbered words so generated blocks stay distinguishable.
            words += [f"w{i}" for i in range(len(set(words)), 500)]
            synthetic_pages = [
                SyntheticPage(words, rng) for _ in range(layouts_per_page)
            ]
            examples = [
                {"html": page.html, "main_blocks": page.main_blocks}
                for page in synthetic_pages
            ]
            if heuristic_blocks := _heuristic_main_blocks(forest):
                examples.append({"html": html, "main_blocks": heuristic_blocks})
            yield pa.RecordBatch.from_pylist(examples)

    repartitioned = sample.repartition(task_slots(pages.sparkSession))
    return repartitioned.mapInArrow(
        generate_examples, "html string, main_blocks array<string>"
    )


def fit_extractor(
    examples: DataFrame, settings: ExtractorSettings = DEFAULT_EXTRACTOR
) -> BoostedTrees:
    """Fit the model on pages (``html``) labelled with the texts of their ``main_blocks``.

    A page is skipped if a main block's text also appears elsewhere on that page.
    """

    def featurize(batches):
        for chunk in (
            chunk for batch in batches for chunk in text_slices(batch, SLICE_BYTES)
        ):
            forest, main_blocks = (
                DomForest(chunk["text"].to_pylist()),
                chunk["main_blocks"].to_pylist(),
            )
            main_sets, page_indices = list(map(set, main_blocks)), segment_ids(
                np.diff(forest.block_offsets)
            )
            is_main = [
                text in main_sets[i]
                for text, i in zip(forest.texts, page_indices, strict=True)
            ]
            n_matched = forest.below(forest.at_leaves(is_main))
            n_expected = np.array(list(map(len, main_blocks)))[
                np.cumsum(forest.depth == 0) - 1
            ]
            features = np.ascontiguousarray(forest.features())
            packed = build_binary_array(
                features, np.arange(len(features) + 1) * features[0].nbytes
            )
            nodes = pa.record_batch({"features": packed, "label": n_matched > 0})
            yield nodes.filter(n_matched[forest.root] <= n_expected)

    labelled_pages = examples.select(col("html").alias("text"), "main_blocks").dropna()
    nodes = labelled_pages.mapInArrow(featurize, "features binary, label boolean")
    sample = (
        nodes.orderBy(xxhash64("features"), "label").limit(settings.max_nodes).toArrow()
    )
    n_features = DomForest([""]).features().shape[1]
    feature_matrix = (
        flatten_to_bytes(sample["features"])[0].view(np.float32).reshape(-1, n_features)
    )
    labels = sample["label"].to_numpy()
    return fit_trees(
        feature_matrix, labels, settings.trees, settings.depth, settings.rate
    )


def extract_page_texts(htmls: list[str | None], model: BoostedTrees) -> list[str]:
    """Return each page's selected blocks in document order, joined by single spaces."""
    forest = DomForest(htmls)
    node_mask = decode(forest, model.logits(forest.features()))
    return [" ".join(blocks) for blocks in _blocks_per_page(forest, node_mask)]


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add or replace ``text`` with the main text of ``html``, keeping all rows and other columns.

    Character references are decoded and whitespace is collapsed. Pages are parsed in full
    regardless of size or depth. Null, empty and textless pages produce an empty string, and
    identical pages produce identical text. If ``model`` is omitted, one is fitted on
    ``label_pages(pages)``.
    """
    model = model or fit_extractor(label_pages(pages))

    def extract(htmls: pa.Array) -> pa.Array:
        chunks = text_slices(pa.table({"text": htmls}), SLICE_BYTES)
        texts = [
            text
            for chunk in chunks
            for text in extract_page_texts(chunk["text"].to_pylist(), model)
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", arrow_udf(extract, "string")(col("html").cast("string"))
    )
