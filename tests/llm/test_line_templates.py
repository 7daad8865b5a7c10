"""Tests for line deduplication against hand-computed results."""

from unittest import mock

import pytest

from citytrips.llm import line_templates
from citytrips.llm.line_templates import (
    drop_template_lines,
    recurring_templates,
    strip_template_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    random_text,
)

# The bylines are synthetic test data.
AUTHORS = ("Ann", "Bo", "Cy", "Di", "Ed", "Flo")
BODIES = [
    f"Posted by {random_text(3, name)}\n\n{random_text(30, name)}" for name in AUTHORS
]
POSTS = [
    (
        n,
        f"Posted  by {name} on 2024-0{n}-11\r\n{BODIES[n]}\nAll rights reserved.\n12 34",
    )
    for n, name in enumerate(AUTHORS)
]
RARE_TEMPLATE_ROWS = [
    (10 + n, "Only in four documents\n" * 9 + str(n)) for n in range(4)
]
NON_TEMPLATE_ROWS = [
    *RARE_TEMPLATE_ROWS,
    *RARE_TEMPLATE_ROWS,
    *enumerate(EDGE_CASE_TEXTS, start=20),
]
ROWS = [
    *POSTS,
    POSTS[0],
    (None, "All rights reserved."),
    (1, "All rights reserved"),
    *NON_TEMPLATE_ROWS,
]


def number_to_word(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def collect_templates(spark, lines):
    return to_multiset(
        recurring_templates(make_documents_df(spark, list(enumerate(lines)))).collect()
    )


def test_variable_fields_become_wildcards(spark):
    actual = recurring_templates(make_documents_df(spark, ROWS)).collect()

    expected = {("Posted by <*> on <*>", 6, 0), ("All rights reserved.", 7, 0)}
    assert {row[:3] for row in actual} == expected


def test_keeps_recurring_lines_only_in_first_document_without_python_udfs(
    spark, monkeypatch
):
    stage_spy = mock.Mock(wraps=line_templates.stage)
    monkeypatch.setattr(line_templates, "stage", stage_spy)

    stripped = strip_template_lines(make_documents_df(spark, ROWS))

    expected = [(n, f"{BODIES[n]}\n12 34", [0, 4]) for n in range(1, 6)] + [
        (None, "", [0])
    ]
    expected += [
        (*row, [])
        for row in (POSTS[0], POSTS[0], (1, "All rights reserved"), *NON_TEMPLATE_ROWS)
    ]
    assert to_multiset(stripped.collect()) == to_multiset(expected)
    for df in (*(call.args[0] for call in stage_spy.call_args_list), stripped):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(name in plan for name in ("Python", "InArrow", "InPandas"))


def test_keep_first_false_strips_all_documents_and_preserves_other_columns(spark):
    cleaned = drop_template_lines(
        make_documents_df(spark, [*POSTS, POSTS[3]]), keep_first=False
    )

    expected = make_documents_df(
        spark, [(n, f"{BODIES[n]}\n12 34") for n in (*range(6), 3)]
    )
    assert cleaned.columns == expected.columns and to_multiset(
        cleaned.collect()
    ) == to_multiset(expected.collect())


def test_handles_long_lines_and_documents_with_many_lines(spark):
    prefix = random_text(20_000, "opening")
    middle = random_text(20_000, "middle")
    long_lines = [
        (n, f"{prefix} {name} {middle} {name}") for n, name in enumerate(AUTHORS[:5])
    ]
    menus = [(10 + n, "Menu") for n in range(4)]
    rows = [*long_lines, *menus, (20, "\n".join(["Menu", "own words"] * 30_000))]

    stripped = strip_template_lines(make_documents_df(spark, rows)).collect()

    expected = [(*long_lines[0], []), (*menus[0], [])]
    expected += [(doc_id, "", [0]) for doc_id, _ in (*long_lines[1:], *menus[1:])]
    expected.append((20, "\n".join(["own words"] * 30_000), list(range(0, 60_000, 2))))
    assert to_multiset(stripped) == to_multiset(expected)


def test_frequent_line_does_not_mask_template_in_same_leaf(spark):
    # The bylines are synthetic test data.
    lines = [f"Posted by {number_to_word(n)} on 2024-01-11" for n in range(1000)]
    lines += ["Posted by admin in News"] * 3000
    lines += [f"Posted by {random_text(3, n)}" for n in range(500)]

    stripped = strip_template_lines(
        make_documents_df(spark, list(enumerate(lines)))
    ).collect()

    assert {row.doc_id for row in stripped if row.text} == {0, 1000, *range(4000, 4500)}


def test_frequent_line_does_not_split_template_with_shared_author(spark):
    # The bylines are synthetic test data.
    lines = [f"Posted by {name} on 2024-01-11" for name in AUTHORS[:5]]
    lines += ["Posted by Ann in News"] * 5

    expected = [("Posted by <*> on <*>", 5, 0, 5), ("Posted by Ann in News", 5, 5, 5)]
    assert collect_templates(spark, lines) == to_multiset(expected)


def test_finds_multiple_templates_in_one_leaf(spark):
    # The log lines are synthetic test data.
    events = (
        "user {} has logged in",
        "job {} ran too long",
        "mail to {} is out",
        "no {} on a map",
    )
    lines = [
        f"2024-01-11 09:30 {events[n % 4].format(number_to_word(n))}"
        for n in range(4000)
    ]

    expected = [
        (f"<*> <*> {event.format('<*>')}", 1000, n, 1000)
        for n, event in enumerate(events)
    ]
    assert collect_templates(spark, lines) == to_multiset(expected)


def test_finds_templates_when_variable_tokens_are_more_frequent_than_constants(spark):
    # The log lines are synthetic test data.
    events = [random_text(4, n) for n in range(40)]
    lines = [
        f"2024-01-11 09:30 {name} {event}" for event in events for name in AUTHORS[:5]
    ]

    expected = [(f"<*> <*> <*> {event}", 5, 5 * n, 5) for n, event in enumerate(events)]
    assert collect_templates(spark, lines) == to_multiset(expected)


def test_splitting_continues_after_voting_round_finds_no_template(spark):
    events = [f"Seen at {a} {b} {c}" for a in "ABCD" for b in "EFGH" for c in "IJKL"]
    lines = [f"{events[n % 64]} {number_to_word(n)}" for n in range(320)]

    expected = [(f"{event} <*>", 5, n, 5) for n, event in enumerate(events)]
    assert collect_templates(spark, lines) == to_multiset(expected)


def test_numeric_lines_do_not_mask_template_with_constant_word(spark):
    lines = [f"{n} 2 3 total" for n in range(5)] + [
        f"1 2 3 {number_to_word(n)}" for n in range(50)
    ]

    assert collect_templates(spark, lines) == to_multiset(
        [("<*> <*> <*> total", 5, 0, 5)]
    )


def test_finds_all_templates_and_shuffles_tokens_only_for_oversized_leaves(
    spark, monkeypatch
):
    tally_spy = mock.Mock(wraps=line_templates._tally)
    monkeypatch.setattr(line_templates, "_tally", tally_spy)
    monkeypatch.setattr(line_templates, "CROWDED_LEAF_TOKENS", 400)
    # The bylines and log lines are synthetic test data.
    lines = [f"Posted by {number_to_word(n)} on 2024-01-11" for n in range(100)]
    lines += [f"Mail to {name} is out" for name in AUTHORS]
    lines += [f"It was {random_text(18, n)}" for n in range(20)]

    actual = collect_templates(spark, lines)

    assert actual == to_multiset(
        [("Posted by <*> on <*>", 100, 0, 100), ("Mail to <*> is out", 6, 100, 6)]
    )
    assert sum(call.args[0].count() for call in tally_spy.call_args_list) == 100 * 5


@pytest.mark.parametrize(("limit", "shuffled_lines"), [(500, 100), (150, 100 + 2 * 25)])
def test_finds_all_templates_and_shuffles_tokens_only_for_oversized_sub_leaves(
    spark, monkeypatch, limit, shuffled_lines
):
    tally_spy = mock.Mock(wraps=line_templates._tally)
    monkeypatch.setattr(line_templates, "_tally", tally_spy)
    monkeypatch.setattr(line_templates, "CROWDED_LEAF_TOKENS", limit)
    # The log lines are synthetic test data.
    event_counts = {
        random_text(4, n): count for n, count in enumerate((25, 25, 18, 17, 15))
    }
    events = [event for event, count in event_counts.items() for _ in range(count)]
    lines = [
        f"2024-01-11 09:30 {number_to_word(n)} {event}"
        for n, event in enumerate(events)
    ]

    actual = collect_templates(spark, lines)

    expected = [
        (f"<*> <*> <*> {event}", n, events.index(event), n)
        for event, n in event_counts.items()
    ]
    assert actual == to_multiset(expected)
    shuffled_dfs = [
        call.args[0].select("form", "sub_leaf").distinct()
        for call in tally_spy.call_args_list
    ]
    assert sum(df.count() for df in shuffled_dfs) == shuffled_lines


@pytest.mark.parametrize("operator", [strip_template_lines, recurring_templates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
