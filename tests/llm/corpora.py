"""Builders for small test corpora. All texts, including the edge cases, are synthetic."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "block",
    "salt",
    "kept",
    "group",
    "score",
    "lines",
    "n_words",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "Été à Nîmes\x1c\x00 \U0001f695 İ.",
    "a" * 70_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def sliding_windows(sequence, width):
    return [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]


def random_text(num_words, seed, syllables=3):
    """Generate seeded random words, varied enough to avoid accidentally repeated phrases."""
    rng = random.Random(seed)
    parts = [a + b for a in "bdfgklmnprst" for b in "aeioué"]
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, syllables)))
        for _ in range(num_words)
    )


def make_documents_df(spark, rows):
    """Build a DataFrame from (id, text[, lang, source]) rows, adding ``CONFLICTING_COLUMNS``."""
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    table = pa.Table.from_pylist(records, SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def with_edge_case_rows(texts):
    """Assign ids to texts and append edge cases, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-3))
    return [
        *rows,
        rows[0],
        (rows[1][0], random_text(60, "tie")),
        (None, texts[2]),
        (None, None),
    ]


def to_multiset(rows):
    return sorted(map(repr, map(tuple, rows)))
