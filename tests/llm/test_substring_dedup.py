"""Tests for the run-length index and byte-level substring deduplication."""

import os.path
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm import queries
from spanloom.llm.buffers import get_string_buffers
from spanloom.llm.run_index import RunLengthIndex
from spanloom.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    create_documents_df,
    generate_text,
)
from tests.support.comparison import assert_same_rows


def reference_substring_dedup(texts, min_bytes):
    """Yield each text's bytes and a boolean mask of the bytes to remove."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + min_bytes]) for i in range(len(data) - min_bytes + 1)]
        for data in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, window_hashes, strict=True):
        removed = np.zeros(len(data), bool)
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removed[i : i + min_bytes] = True
        yield np.frombuffer(data, np.uint8), removed


def count_spans(mask):
    return sum(value for value, _ in groupby(mask.tolist()))


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=5))
def test_matching_statistics_match_reference(texts):
    index = RunLengthIndex.build(*get_string_buffers(pa.array(texts)))
    suffixes = [text[i:] for text in texts for i in range(len(text) + 1)]
    expected = [
        max(
            len(os.path.commonprefix([suffix, other])) * (m != n)
            for m, other in enumerate(suffixes)
        )
        for n, suffix in enumerate(suffixes)
    ]
    assert index.matching_statistics().tolist() == expected


def test_duplicates_increase_bwt_run_lengths_but_not_run_count():
    text = generate_text(random.Random(0), 100)
    single_index, repeated_index = (
        RunLengthIndex.build(*get_string_buffers(pa.array([text] * n))) for n in (1, 20)
    )
    lengths = [
        index.run_lengths[index.run_symbols < 256].tolist()
        for index in (single_index, repeated_index)
    ]
    assert lengths[1] == [20 * length for length in lengths[0]]


def test_dedup_matches_reference_when_skewed_anchors_are_repartitioned(large_spark):
    rng = random.Random(2)
    shared_text = generate_text(rng, 12)
    min_match = "0123456789" * 3
    rows = [
        (n, f"{generate_text(rng, 6)} {shared_text} {generate_text(rng, 6)}")
        for n in range(40)
    ]
    rows += [(100 + n, "".join(rng.choices("ab", [9, 1], k=60))) for n in range(20)]
    rows += [
        (200, "z" * 30),
        (201, "y" * 31),
        (202, "<" + "xw" * 16 + ">"),
        (203, "q" * 70_000),
    ]
    rows += [
        (204, f"é{min_match}é"),
        (205, f"©{min_match}è"),
        (206, min_match[1:]),
        (207, min_match[:1]),
    ]
    rows += [(208, generate_text(rng, 9))] * 2 + EDGE_CASE_ROWS
    docs = create_documents_df(large_spark, rows)
    result = remove_repeated_substrings(docs, min_bytes=30, max_group=3).collect()

    expected = [
        (doc_id, len(data), count_spans(removed), data[~removed].tobytes())
        for (doc_id, _), (data, removed) in zip(
            rows, reference_substring_dedup([t for _, t in rows], 30)
        )
    ]
    actual = [
        (row.doc_id, row.n_bytes, len(row.removed_spans), row.kept_bytes)
        for row in result
    ]
    assert_same_rows(actual, expected)
    texts = {row.doc_id: row.text for row in result}
    assert [texts[n] for n in (200, 201, 204, 205, 9_001)] == [
        "z" * 30,
        "",
        "é",
        "©",
        None,
    ]
    assert_passed_through(result)


def test_removes_long_duplicate_from_both_documents(spark):
    text = generate_text(random.Random(18), 300_000)
    docs = create_documents_df(spark, [(1, f"<{text}>"), (2, f"({text})")])
    result_df = remove_repeated_substrings(docs).select("doc_id", "text")
    assert dict(result_df.collect()) == {1: "<>", 2: "()"}


def test_min_match_length_is_measured_in_bytes_not_words(spark, tmp_path):
    text_a, text_b = (" ".join(f"{prefix}{n}" for n in range(200)) for prefix in "ab")
    passages = (text_a[:399], text_b[:400])
    texts = [
        f"{delimiter}{passage}{delimiter}" for passage in passages for delimiter in "<("
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.repeated_substrings(spark, str(tmp_path)).sort("doc_id")
    assert (
        result_df.select("n_bytes", "n_removed").collect()
        == [(401, 0)] * 2 + [(402, 400)] * 2
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(data),
            removed.sum(),
            count_spans(removed),
            sha256(data[~removed]).hexdigest(),
        )
        for doc_id, (data, removed) in zip(
            docs["doc_id"], reference_substring_dedup(docs["text"], 400), strict=True
        )
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_substrings(spark, data_dir).collect(), expected)
