"""Tests for boilerplate removal against a reference template tree. All notices and addresses are synthetic."""

import random

from orderledger.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)
from tests.compare import assert_rows
from tests.executed import physical_plan, stored_frames
from tests.llm.brute_force import find_recurring_lines
from tests.llm.corpus import EDGE_CASE_ROWS, VOCABULARY, random_prose

MIN_TWO_TEXTS_TREE = TemplateTree(min_texts=2)


def test_masks_variable_fields_and_preserves_prose(documents):
    rng = random.Random(6)
    bodies = [random_prose(rng, 40) for _ in range(12)]
    pages = [
        f"Posted by {VOCABULARY[n]} on 2026-01-{n} in the blog\n{body}\n  Write to  user{n}@example.org today\r"
        for n, body in enumerate(bodies)
    ]
    assert_rows(
        drop_template_lines(documents(pages)).select("text", "n_dropped"),
        [(body, 2) for body in bodies],
    )
    templates = [("Posted by <*> on <*> in the blog", 12), ("Write to <*> today", 12)]
    assert_rows(find_recurring_templates(documents(pages)), templates)


def test_skewed_leaves_match_reference_without_python_udfs(documents, task_rows):
    rng = random.Random(7)
    tree = TemplateTree(constant_percent=60, min_texts=4)

    def random_line():
        return " ".join(
            rng.choices(
                ["a", "b", "c", "d", "7", "e"], [9, 5, 3, 2, 1, 1], k=rng.randint(0, 8)
            )
        )

    texts = ["\n".join(random_line() for _ in range(6)) for _ in range(80)]
    to_drop = find_recurring_lines(texts, tree)
    expected = [
        "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in to_drop[text]
        )
        for text in texts
    ]
    assert 100 < sum(map(len, to_drop.values())) < 380
    docs = documents(texts)
    task_rows(1)
    with stored_frames() as frames:
        cleaned = drop_template_lines(docs, tree)
    assert_rows(cleaned.select("doc_id", "text"), enumerate(expected))
    plans = "".join(map(physical_plan, [*frames, cleaned]))
    assert not [node for node in ("Python", "Arrow", "Pandas") if node in plans]


def test_drops_long_lines_duplicated_in_two_texts_by_default(documents):
    long_line = "this line of just eight words is shared"
    cjk_line = "这是一句没有空格的话" * 5
    short_line = "seven words are not long enough yet"
    numeric_template = "sales in the north rose by {} percent last year"
    bodies = [f"{short_line}\n{numeric_template.format(n)}" for n in range(4)]
    duplicate = "a long line that only exact copies of one text have\n" * 2
    shared_lines = [long_line, f" {long_line}\r", cjk_line, cjk_line]
    texts = [
        *(f"{line}\n{body}" for line, body in zip(shared_lines, bodies)),
        duplicate,
        duplicate,
    ]
    docs = documents(texts)
    assert_rows(
        drop_template_lines(docs).select("doc_id", "text"),
        enumerate([*bodies, duplicate, duplicate]),
    )
    expected_keep_first = [
        texts[0],
        bodies[1],
        texts[2],
        bodies[3],
        duplicate,
        duplicate,
    ]
    assert_rows(
        drop_template_lines(docs, keep_first=True).select("doc_id", "text"),
        enumerate(expected_keep_first),
    )
    assert_rows(find_recurring_templates(docs), [(long_line, 2), (cjk_line, 2)])


def test_lines_with_only_variable_tokens_require_exact_match(documents):
    footers = [
        "https://example.org/terms",
        "help@example.org 555-0100",
        "版权所有2026示例公司",
        "<*>",
    ]
    bodies = [
        f"https://example.org/{n}\n\n1 2 3 4 5 6 7 8 9 {n}\n{n // 4}" for n in range(5)
    ]
    docs = documents(["\n".join([body, *footers]) for body in bodies])
    assert_rows(drop_template_lines(docs).select("doc_id", "text"), enumerate(bodies))
    assert_rows(find_recurring_templates(docs), [(footer, 5) for footer in footers])


def test_counts_each_line_once_per_distinct_text(documents):
    texts = ["copied text\nwith two lines"] * 9 + ["again\nagain\nagain"]
    assert_rows(
        drop_template_lines(documents(texts), MIN_TWO_TEXTS_TREE).select(
            "doc_id", "text"
        ),
        enumerate(texts),
    )


def test_keeps_first_occurrence_and_drops_emptied_documents(documents):
    rows = [
        (None, "shared line\nno id", "a"),
        (3, "shared line\nthird", "a"),
        (2, "second\nshared line", "a"),
    ]
    docs = documents([*rows, (4, "shared line\n ", "a"), (5, "", "a")])
    cleaned = drop_template_lines(
        docs, MIN_TWO_TEXTS_TREE, keep_first=True, min_words=1
    )
    assert_rows(
        cleaned.select("doc_id", "text"),
        [(None, "no id"), (3, "third"), (2, "second\nshared line"), (5, "")],
    )


def test_min_words_applies_only_to_modified_texts(documents):
    docs = documents(
        ["menu entry", "menu entry\none\n two", " one two\nmenu entry\nthree", "short"]
    )
    cleaned = drop_template_lines(
        docs, MIN_TWO_TEXTS_TREE, keep_first=True, min_words=3
    )
    assert_rows(
        cleaned.select("doc_id", "text"),
        [(0, "menu entry"), (2, " one two\nthree"), (3, "short")],
    )


def test_handles_text_with_many_dropped_and_retained_lines(documents):
    texts = ["own line\nmenu entry\n" * 50_000 + "last", "menu entry"]
    cleaned = drop_template_lines(documents(texts), MIN_TWO_TEXTS_TREE, min_words=1)
    assert_rows(cleaned.select("n_lines", "n_dropped"), [(100_001, 50_000)])
    assert_rows(cleaned.select("text"), [("own line\n" * 50_000 + "last",)])


def test_edge_case_rows_pass_through(odd_docs, no_docs):
    cleaned = drop_template_lines(odd_docs, MIN_TWO_TEXTS_TREE)
    assert cleaned.columns == [*odd_docs.columns, "n_lines"]
    expected = [
        (n, text, 0 if text is None else text.count("\n") + 1, 0, "extra")
        for n, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped", "tokens"), expected
    )
    assert drop_template_lines(no_docs).collect() == []
