"""Line deduplication with a log-template tree, using only DataFrame operations.

Boilerplate rarely repeats exactly: "Posted by Ann on 3 May" and "Posted by Bo on 9 May" share one
template. As in Drain (He et al., 2017), tokens with a digit are masked, and a fixed-depth tree
routes each line by its token count and leading tokens to a leaf, within which variable fields
become wildcards. Drain processes lines sequentially. This module instead counts token support at
each position of a leaf, which needs only aggregations and is independent of row order. Unmatched
lines are split into sub-leaves and recounted, so a template needs no minimum share of its leaf.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_remove,
    array_repeat,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from citytrips.llm.frames import (
    doc_join_key,
    select_id_and_text,
    salted_join,
    stage,
    wrap_with_join_key,
)
from citytrips.runtime import num_shuffle_partitions, spread

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*"
# Per-line columns carried through a counting round. ``voters`` is precomputed only for whole
# leaves. All lines in a group share the same ``most_lines``, an upper bound on their number.
VOTER_COLUMNS = (
    "form",
    "sub_leaf",
    "votes",
    "voters",
    "n_tokens",
    "most_lines",
    "last_turnout",
)
# A leaf or sub-leaf with more tokens is too large for one task, so it is partitioned by field.
CROWDED_LEAF_TOKENS = 500_000


@dataclass(frozen=True)
class TemplateSettings:
    """Tree shape and thresholds for detecting recurring templates.

    A token is constant at its position if it occurs there in at least ``min_documents`` documents
    and a ``min_vote`` fraction of its leaf. If at least a ``similarity`` fraction of a line's
    tokens are constant, the rest become wildcards; otherwise the same rules are reapplied among
    the lines that share one of its non-constant tokens. A template recurs if it appears in at
    least ``min_documents`` documents; lines whose template has less support are also retried. A
    line that matches several templates is assigned the one with the most documents.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_vote: float = 0.3
    min_documents: int = 5


DEFAULT_TEMPLATES = TemplateSettings()


def _split_lines(text: str) -> Column:
    return split(text, "\n")


def _tokenize_line(line: Column) -> Column:
    space_delimited = regexp_replace(line, r"[\x09-\x0D]", " ")
    masked = regexp_replace(space_delimited, TOKEN_WITH_DIGIT, WILDCARD)
    normalized = when(line.rlike(r"[0-9\x09-\x0D]"), masked).otherwise(line)
    return array_remove(split(normalized, " "), "")


def _route_lines_to_leaves(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the location, ``leaf`` and token hash (``form``) of every non-blank line."""
    texts = spread(select_id_and_text(docs)).select(doc_join_key(), "text")
    lines = texts.select(
        "doc", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    tokens = col("tokens")
    leaf = xxhash64(size(tokens), F.slice(tokens, 1, settings.leading_tokens))
    routed = lines.withColumn("tokens", _tokenize_line(col("line"))).select(
        "doc",
        "line_no",
        when(size(tokens) > 0, leaf).alias("leaf"),
        xxhash64(tokens).alias("form"),
    )
    return stage(routed, "lines").filter(col("leaf").isNotNull())


def _find_candidate_forms(
    docs: DataFrame, routed: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the distinct tokenized lines of leaves that meet the ``min_documents`` threshold."""
    forms = routed.groupBy("leaf", "form").agg(
        count_distinct("doc").alias("votes"),
        F.min(struct("doc", "line_no")).alias("example"),
    )
    leaves = routed.groupBy("leaf").agg(
        count_distinct("doc").alias("voters"), count("*").alias("most_lines")
    )
    candidates = salted_join(
        forms, leaves.filter(leaves.voters >= settings.min_documents), "leaf", "form"
    )
    entry = struct("leaf", "form", "votes", "voters", "most_lines", "example.line_no")
    forms_by_doc = candidates.groupBy("example.doc").agg(
        collect_list(entry).alias("forms")
    )
    example_docs = (
        select_id_and_text(docs)
        .select(doc_join_key(), "text")
        .join(forms_by_doc.hint("shuffle_hash"), "doc")
    )
    lines = example_docs.select("forms", _split_lines("text").alias("lines")).select(
        "lines", inline("forms")
    )
    example_lines = lines.withColumn("line", get("lines", col("line_no"))).drop(
        "lines", "line_no"
    )
    return (
        example_lines.distinct()
        .withColumn("tokens", _tokenize_line(col("line")))
        .drop("line")
    )


def _mask_variable_tokens(tokens: Column, constant_positions: Column) -> Column:
    """Replace tokens outside the sorted ``constant_positions`` with wildcards, in linear time."""

    def wildcards_between(left, right):
        return array_repeat(lit(WILDCARD), right - coalesce(left, lit(-1)) - 1)

    def build_segment(position, index):
        return array_append(
            wildcards_between(get(constant_positions, index - 1), position),
            tokens[position],
        )

    trailing_wildcards = wildcards_between(array_max(constant_positions), size(tokens))
    return concat(
        flatten(transform(constant_positions, build_segment)), trailing_wildcards
    )


def _tally(ballots: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Keep rows whose field recurs, adding its ``support`` and a ``members`` hash of its forms."""
    field_stats = ballots.groupBy("field").agg(
        F.sum("votes").alias("support"), bit_xor("form").alias("members")
    )
    recurring = field_stats.filter(col("support") >= settings.min_documents)
    return salted_join(ballots, recurring, "field", "form")


def _tally_lines(
    lines: DataFrame,
    ballots: Callable[[DataFrame], DataFrame],
    settings: TemplateSettings,
) -> DataFrame:
    """Compute ``_tally`` of ``ballots(lines)``, shuffling per-token rows only for oversized groups.

    In a larger corpus, more lines share a leaf and need more rounds. Lines are therefore
    repartitioned by ``sub_leaf`` before exploding, and their tokens are counted in that partition.
    """
    is_oversized = col("most_lines") * col("n_tokens") > CROWDED_LEAF_TOKENS
    partitioned = lines.filter(~is_oversized).repartition(
        num_shuffle_partitions(lines.sparkSession), "sub_leaf"
    )
    window = Window.partitionBy("field", "sub_leaf")
    with_support = ballots(partitioned).withColumns(
        {
            "support": F.sum("votes").over(window),
            "members": bit_xor("form").over(window),
        }
    )
    recurring = with_support.filter(col("support") >= settings.min_documents)
    if lines.filter(is_oversized).isEmpty():
        return recurring
    return recurring.unionByName(_tally(ballots(lines.filter(is_oversized)), settings))


def _find_recurring_fields(
    field_support: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Collect the recurring ``fields`` for each ``form`` and ``sub_leaf``.

    A field is a token at a position of a leaf or sub-leaf; ``quorum`` is the support it needs to
    be constant. Fields still eligible for a split (``open``) sort last, by ascending support.
    Lines with too few recurring fields for a template are dropped.
    """
    entry = struct("open", "support", "members", "position", "worded", "field")
    line_fields = field_support.groupBy(*VOTER_COLUMNS).agg(
        sort_array(collect_list(entry)).alias("fields")
    )
    # Every line in a sub-leaf contains the field it was split on, so no field has higher support.
    line_fields = line_fields.withColumn("turnout", array_max("fields.support"))
    min_support = coalesce("voters", "turnout") * min(settings.min_vote, 1)
    candidates = line_fields.filter(
        size("fields") / col("n_tokens") >= settings.similarity
    )
    return stage(candidates.withColumn("quorum", min_support), "line-votes")


def _split_into_sub_leaves(
    unmatched: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return one row per line and new ``sub_leaf``, with the number of ``skipped`` fields.

    A line is assigned to the sub-leaf of every field that could be a template's rarest constant,
    so lines of one template are grouped together however common their variable tokens are. Fields
    with the same members share a sub-leaf. Skipped fields have their own sub-leaves, so they are
    not used for further splits.
    """

    def starts_sub_leaf(index):
        field = get("fields", index)
        previous = get("fields", index - 1)
        has_same_members = (
            (index > 0) & previous.open & (previous.members == field.members)
        )
        has_enough_fields = (size("fields") - index) / col(
            "n_tokens"
        ) >= settings.similarity
        return (
            field.open
            & (field.support < col("quorum"))
            & ~has_same_members
            & has_enough_fields
        )

    split_indices = F.filter(sequence(lit(0), size("fields") - 1), starts_sub_leaf)
    exploded = unmatched.withColumn("skipped", explode(split_indices))
    split_field = get("fields", col("skipped"))
    max_lines = least("most_lines", split_field.support)
    return exploded.withColumns(
        {"sub_leaf": split_field.field, "most_lines": max_lines}
    )


def _merge_sub_leaves(rare_matches: DataFrame) -> DataFrame:
    """Move each group's given lines to one new ``sub_leaf``, unless the group stopped shrinking."""
    is_shrinking = col("last_turnout").isNull() | (col("turnout") < col("last_turnout"))
    num_closed = size(F.filter("fields", lambda field: ~field.open))
    merged_columns = {"sub_leaf": xxhash64("sub_leaf"), "skipped": num_closed}
    return rare_matches.filter(is_shrinking).withColumns(merged_columns)


def _init_sub_leaves(forms: DataFrame) -> DataFrame:
    """Initialize each line's ``sub_leaf`` to its whole leaf."""
    initial_columns = {
        "n_tokens": size("tokens"),
        "last_turnout": lit(None).cast("long"),
    }
    return forms.withColumnRenamed("leaf", "sub_leaf").withColumns(initial_columns)


def _explode_tokens(lines: DataFrame) -> DataFrame:
    """Explode lines to one row per token, for counting support across the whole leaf."""
    return lines.select("*", posexplode("tokens").alias("position", "token")).select(
        *VOTER_COLUMNS,
        "position",
        (col("token") != WILDCARD).alias("worded"),
        xxhash64("sub_leaf", "position", "token").alias("field"),
        lit(True).alias("open"),
    )


def _explode_recurring_fields(waiting: DataFrame) -> DataFrame:
    """Explode lines to one row per recurring field, for counting in the new ``sub_leaf``."""
    next_round_columns = {
        "voters": lit(None).cast("long"),
        "last_turnout": col("turnout"),
    }
    fields = waiting.withColumns(next_round_columns).select(
        "*", posexplode("fields").alias("at", "old")
    )
    return fields.select(
        *VOTER_COLUMNS,
        "old.position",
        "old.worded",
        xxhash64("sub_leaf", "old.field").alias("field"),
        (col("at") >= col("skipped")).alias("open"),
    )


def _find_constant_positions(forms: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each ``form`` with the ``constant`` positions of every template it matches.

    Iterates until no lines are pending. This terminates because a split leaves a sub-leaf with
    less than ``min_vote`` of its parent's support, and lines are regrouped only while their group
    keeps shrinking.
    """
    constant_fields = F.filter("fields", lambda field: field.support >= col("quorum"))
    is_similar = size(constant_fields) / col("n_tokens") >= settings.similarity
    has_template = is_similar & array_contains(constant_fields.worded, True)
    field_support = _tally_lines(_init_sub_leaves(forms), _explode_tokens, settings)
    results = []
    while True:
        candidates = _find_recurring_fields(field_support, settings)
        matched = candidates.filter(has_template).withColumn(
            "choice", xxhash64(constant_fields.field)
        )
        results.append(
            matched.select(
                "form", sort_array(constant_fields.position).alias("constant")
            )
        )
        template_support = matched.groupBy("choice").agg(
            F.sum("votes").alias("support")
        )
        rare_templates = template_support.filter(
            col("support") < settings.min_documents
        ).select("choice")
        rare_matches = salted_join(matched, rare_templates, "choice", "form").drop(
            "choice"
        )
        sub_leaves = _split_into_sub_leaves(
            candidates.filter(~has_template).unionByName(rare_matches), settings
        )
        waiting = stage(
            sub_leaves.unionByName(_merge_sub_leaves(rare_matches)), "sub-leaves"
        )
        if waiting.isEmpty():
            return reduce(DataFrame.union, results).distinct()
        field_support = _tally_lines(waiting, _explode_recurring_fields, settings)


def _build_templates(forms: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Build every ``template`` for each ``form``. No template consists only of wildcards."""
    template_tokens = _mask_variable_tokens(col("tokens"), col("constant"))
    matched = forms.join(_find_constant_positions(forms, settings), "form")
    return matched.select("form", array_join(template_tokens, " ").alias("template"))


def _find_recurring_lines(
    docs: DataFrame, settings: TemplateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the lines whose template recurs, and a lookup table of template text by id."""
    routed = _route_lines_to_leaves(docs, settings)
    templates = _build_templates(
        stage(_find_candidate_forms(docs, routed, settings), "line-forms"), settings
    )
    templates = stage(
        templates.withColumn("template_id", xxhash64("template")), "templates"
    )
    form_templates = templates.select("form", "template_id")
    occurrences = salted_join(routed, form_templates, "form", "doc")
    first_doc = F.min(struct(col("doc.doc_id").isNull(), "doc")).doc
    template_stats = occurrences.groupBy("template_id").agg(
        count_distinct("doc").alias("n_documents"), first_doc.alias("first_doc")
    )
    recurring = template_stats.filter(col("n_documents") >= settings.min_documents)
    most_frequent = F.max(struct("n_documents", "template_id", "first_doc")).alias(
        "widest"
    )
    best_templates = (
        salted_join(form_templates, recurring, "template_id", "form")
        .groupBy("form")
        .agg(most_frequent)
    )
    best_templates = stage(
        best_templates.select("form", "widest.*"), "chosen-templates"
    )
    return (
        salted_join(routed, best_templates, "form", "doc"),
        templates.drop("form").distinct(),
    )


def recurring_templates(
    docs: DataFrame, settings: TemplateSettings = DEFAULT_TEMPLATES
) -> DataFrame:
    """Return each recurring ``template`` with ``n_documents``, ``first_doc_id`` and ``n_lines``."""
    lines, templates = _find_recurring_lines(docs, settings)
    first_doc_id = col("first_doc.doc_id").alias("first_doc_id")
    line_counts = lines.groupBy("template_id", "n_documents", first_doc_id).agg(
        count("*").alias("n_lines")
    )
    return templates.join(line_counts, "template_id").drop("template_id")


def _strip_recurring_lines(
    docs: DataFrame, settings: TemplateSettings, keep_first: bool
) -> DataFrame:
    """Return each input ``row`` with its remaining ``text`` and ``dropped_lines`` indices."""
    lines, _ = _find_recurring_lines(docs, settings)
    if keep_first:
        lines = lines.filter(col("doc") != col("first_doc"))
    lines_to_drop = lines.groupBy("doc").agg(
        sort_array(collect_set("line_no")).alias("dropped")
    )
    joined = wrap_with_join_key(docs).join(
        lines_to_drop.hint("shuffle_hash"), "doc", "left"
    )
    has_dropped_lines = col("dropped").isNotNull()
    with_lines = joined.withColumn(
        "lines", when(has_dropped_lines, _split_lines("row.text"))
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    text = when(has_dropped_lines, cleaned_text).otherwise(col("row.text"))
    dropped_indices = coalesce("dropped", array().cast("array<int>"))
    return with_lines.select(
        "row", text.alias("text"), dropped_indices.alias("dropped_lines")
    )


def strip_template_lines(
    docs: DataFrame,
    settings: TemplateSettings = DEFAULT_TEMPLATES,
    keep_first: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` without recurring lines, and ``dropped_lines``.

    Lines end at a line feed, may have any length and are numbered from 0. With ``keep_first``, the
    document with the smallest id (nulls last) keeps a template's lines, so heavily duplicated text
    is not lost entirely. Rows with the same id and text count as one document and get the same
    result. Blank lines and lines with only masked tokens are kept, and null text stays null.
    """
    return _strip_recurring_lines(docs, settings, keep_first).select(
        "row.doc_id", "text", "dropped_lines"
    )


def drop_template_lines(
    docs: DataFrame,
    settings: TemplateSettings = DEFAULT_TEMPLATES,
    keep_first: bool = True,
) -> DataFrame:
    """Clean ``text`` as ``strip_template_lines`` does, preserving all input rows and columns."""
    updated_row = col("row").withField("text", col("text"))
    return (
        _strip_recurring_lines(docs, settings, keep_first)
        .select(updated_row.alias("row"))
        .select("row.*")
    )
