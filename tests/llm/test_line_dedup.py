"""Tests for deduplicating sliding windows of lines."""

import random

from spanloom.llm import queries
from spanloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_passed_through,
    create_documents_df,
    split_words,
)
from tests.support.comparison import assert_same_rows


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if split_words(line)]
        for window in zip(non_blank, non_blank[1:], non_blank[2:], strict=False):
            content = tuple(lines[i] for i in window)
            if content in seen:
                removed.update(range(window[0], window[2] + 1))
            seen.add(content)
        remaining = [line for i, line in enumerate(lines) if i not in removed]
        yield doc_id, "\n".join(remaining), len(removed)


def test_removes_later_occurrences_and_preserves_edge_case_rows(either_spark):
    rng = random.Random(1)
    line_pool = ["", " ", "a", "a ", "a\r", "b", "c", "ab", "é"]
    rows = [
        (n - 40, "\n".join(rng.choices(line_pool, k=rng.randint(0, 12))))
        for n in range(120)
    ]
    rows += [(200 + n, f"head {n}\nfooter 1\nfooter 2\n\nfooter 3") for n in range(60)]
    rows += [(300, "\n".join(f"line {n % 20_000}" for n in range(50_000)))]
    result = remove_repeated_lines(
        create_documents_df(either_spark, rows + EDGE_CASE_ROWS)
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed_lines) for row in result],
        [*reference_line_dedup(rows), *((*row, 0) for row in EDGE_CASE_ROWS)],
    )
    assert_passed_through(result)


def test_null_id_sorts_last_and_removed_ranges_are_merged(spark):
    docs = create_documents_df(spark, [(None, "x\na\nb\nc\nd\ny"), (7, "a\nb\nc\nd")])
    result = {row.doc_id: row for row in remove_repeated_lines(docs).collect()}
    assert (result[7].text, result[7].removed_lines) == ("a\nb\nc\nd", [])
    assert (result[None].text, result[None].removed_lines) == ("x\ny", [(1, 5)])


def test_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(queries.repeated_lines, spark, sample_dir)
