"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from spanloom.llm import queries
from spanloom.llm.secret_scan import CHARACTER_CLASSES, peak_entropy, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, assert_passed_through, create_documents_df
from tests.support.comparison import assert_same_rows
from tests.support.sessions import get_query_plan

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def find_base_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def redact_spans(text, spans):
    redacted_positions = {i for _, start, end in spans for i in range(start, end)}
    output_parts = (
        (
            char
            if i not in redacted_positions
            else "" if i - 1 in redacted_positions else "[SECRET]"
        )
        for i, char in enumerate(text)
    )
    return "".join(output_parts)


def test_pattern_spans_and_redaction_match_reference(spark):
    rng = random.Random(6)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        *" \"'\n😀",
    ]
    fragments += ["token=", "AKIA", "QWERTY12", "9f3c2ab41d07", "abc", "é"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += ["token=token: hidden1", "é secret=hunter22 " * 3_000, "a1" * 50_000]
    result = scan_secrets(
        create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ).collect()
    assert len(result) == len(texts) + len(EDGE_CASE_ROWS)
    assert {span.kind for row in result for span in row.secrets} >= set(BASE_RULES)
    for row in result:
        assert [
            span for span in row.secrets if span.kind in BASE_RULES
        ] == find_base_spans(row.text)
        assert row.redacted_text == (row.text and redact_spans(row.text, row.secrets))
    assert_passed_through(result)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_entropy_matches_per_window_computation(spark, characters):
    rng = random.Random(7)
    window_size = characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[: n + 1], k=window_size + 3 * n))
        for n in range(30)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    entropy_df = docs.select("text", peak_entropy(col("text"), characters))
    for text, peak in entropy_df.collect():
        windows = (
            Counter(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        )
        entropies = (
            -sum(n / window_size * math.log2(n / window_size) for n in w.values())
            for w in windows
        )
        assert peak == pytest.approx(max(entropies), abs=1e-6)


def test_entropy_detects_secrets_missed_by_patterns_unless_allowlisted(spark):
    key = "".join(random.Random(8).sample(string.ascii_letters + string.digits, 40))
    cases = {
        f"bearer {key}": ["entropy_alnum"],
        f"{'a' * 200}{key}{'a' * 200}".replace("aa", "zz"): ["entropy_alnum"],
        f"{key[:13]}+{key[13:26]}/{key[26:]}": ["entropy_base64"],
        "9F3C2AB41D07E865B2C9F04A71D3": ["entropy_hex"],
        f"token = {key}": ["assign"],
        f"password: {key}EXAMPLE": ["assign"],
        f"{key}EXAMPLE": [],
        "3f2b8c1e-9d47-4a6b-b5e0-7c19d8a2f364": [],
        "parseQuickBrownFox2Jumped and pneumonoultramicroscopicsilicovolcanoconiosis": [],
    }
    result = scan_secrets(create_documents_df(spark, enumerate(cases))).collect()
    assert {row.text: [span.kind for span in row.secrets] for row in result} == cases


def test_empty_input(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, sample_dir):
    def build_expected_row(doc):
        spans = find_base_spans(doc["text"], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_RULES)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    result_df = queries.secrets_found(spark, sample_dir)
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert_same_rows(
        result_df.drop("spans").collect(), list(map(build_expected_row, docs))
    )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result_df))


def test_query_assignment_spans_include_key_name(spark, tmp_path):
    cases = {
        "😀 PassWord = 'hunter22'": "assign:2:22",
        f"api_key:{'ab' * 12}": "assign:0:32,hex:8:32",
        "token=short": "",
    }
    create_documents_df(spark, enumerate(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.secrets_found(spark, str(tmp_path)).sort("doc_id")
    assert result_df.select("spans", "base_sha256").collect() == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]
