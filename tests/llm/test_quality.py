"""Tests for quality rules and false rejection rate control. The low-quality text is synthetic."""

import math
import random
import re
import string
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from spanloom.llm import queries
from spanloom.llm.quality import binomial_cdf, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_passed_through,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support.sessions import get_query_plan


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(9)
    fragments = ["a ", "b ", "ab ", "c\n", "\n", "#", "😀\t", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(150)]
    unique_words = [f"w{n}" for n in range(50)]
    half_repeated = " ".join(unique_words + ["x"] * 50)
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        half_repeated,
        half_repeated + " x",
    ]
    texts += [generate_text(rng, 100_000), "again " * 100_000]
    docs = create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]).withColumn(
        "KEPT", lit("stale")
    )
    result = evaluate_quality(
        docs, create_labels_df(spark, [(1, None), (None, 1)])
    ).collect()
    assert len(result) == len(texts) + len(EDGE_CASE_ROWS)
    for row in result:
        assert reference_quality_metrics(row.text).items() <= row.asDict().items()
        assert row.kept is not row.base_failed
    assert_passed_through(result)


def test_each_stratum_uses_only_thresholds_validated_on_its_holdout(either_spark):
    rng = random.Random(10)
    # (language, document count, max symbols per good document, fraction of bad documents)
    strata = [
        ("plain", 1_500, 0, 0.7),
        ("marked", 300, 60, 0.0),
        (None, 600, 0, 0.2),
        ("rare", 30, 0, 0.5),
    ]
    rows, ground_truth = [], []
    for lang, count, max_symbols, bad_fraction in strata:
        for _ in range(count):
            ground_truth.append(rng.random() >= bad_fraction)
            n_symbols = (
                rng.randint(0, max_symbols) if ground_truth[-1] else rng.randint(20, 40)
            )
            words = [
                "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(60)
            ]
            noisy_words = [f"#{word[1:]}" for word in words[:n_symbols]] + words[
                n_symbols:
            ]
            rows.append((len(rows), " ".join(noisy_words), lang))
    labels = create_labels_df(
        either_spark,
        [(n, int(is_good)) for n, is_good in enumerate(ground_truth) if n % 4],
    )
    result = (
        evaluate_quality(create_documents_df(either_spark, rows), labels)
        .filter("doc_id % 4 = 0")
        .collect()
    )

    def retention_rate(lang, is_good):
        kept_flags = [
            row.kept
            for row in result
            if (row.lang, ground_truth[row.doc_id]) == (lang, is_good)
        ]
        return sum(kept_flags) / len(kept_flags)

    assert all(retention_rate(lang, True) >= 0.95 for lang, *_ in strata)
    assert [retention_rate(lang, False) for lang in ("plain", None, "rare")] == [
        0,
        0,
        1,
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (7, 7), (90, 2_000), (700, 16_000)]
    cases_df = spark.createDataFrame(cases, "events long, trials long")
    result_df = cases_df.select("*", binomial_cdf(col("events"), col("trials"), 0.05))
    for events, trials, cdf in result_df.collect():
        numerator = sum(
            math.comb(trials, k) * 19 ** (trials - k) for k in range(events + 1)
        )
        assert cdf == pytest.approx(float(Fraction(numerator, 20**trials)), rel=1e-8)


def test_empty_input(spark):
    assert (
        evaluate_quality(
            create_documents_df(spark, []), create_labels_df(spark, [])
        ).collect()
        == []
    )


def test_query_matches_sql_and_retains_good_documents_without_python_udfs(
    spark, sample_dir
):
    rows = assert_matches_sql(
        queries.quality_verdicts, spark, sample_dir, "text_statistics"
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    quality_by_doc = dict(zip(labels["doc_id"], labels["quality"], strict=True))
    confusion_matrix = Counter(
        (quality_by_doc.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
    assert not re.search(
        "Python|Arrow", get_query_plan(queries.quality_verdicts(spark, sample_dir))
    )
