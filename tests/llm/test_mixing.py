"""Tests for weighted source mixing."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm import queries
from spanloom.llm.mixing import fit_budget, mix_sources, explode_copies
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    create_documents_df,
    split_words,
)
from tests.support.comparison import assert_same_rows

histograms = st.dictionaries(
    st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=6
)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * per_weight for source, weight in weights.items()
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(rows, tolerance):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= tolerance
        assert row.taken == row.copies * row.size
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )


@settings(deadline=None, database=None)
@given(histograms, st.floats(0, 1))
def test_fit_budget_finds_closest_subset_sum(histogram, fraction):
    lengths = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget, subset_sums = int(fraction * (lengths @ counts)), {0}
    for length in np.repeat(lengths, counts):
        subset_sums |= {total + length for total in subset_sums}
    selected = fit_budget(lengths, counts, budget)
    assert ((selected >= 0) & (selected <= counts)).all()
    assert abs(lengths @ selected - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_budget_between_gcd_multiples_uses_nearest_sum():
    assert fit_budget(np.array([52, 56]), np.array([3, 5]), 81).tolist() == [2, 0]


def test_large_budget_is_met_exactly_with_uniform_sampling_fraction():
    lengths = np.arange(50, 20_000)
    counts = 10**12 // lengths**2
    budget = int(lengths @ counts) // 3
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget
    assert selected / counts == pytest.approx(1 / 3, abs=1e-3)


def test_meets_targets_with_edge_case_rows_regardless_of_partitioning(
    spark, large_spark
):
    rng = random.Random(11)
    sources = rng.choices(
        ["hot", "B", "", "😀", "\uffff", None], [20, 4, 4, 4, 4, 4], k=900
    )
    texts = ["w " * rng.choice([7, 7, rng.randint(1, 40)]) for _ in sources]
    rows = [(n, texts[n], "en", source) for n, source in enumerate(sources)]
    rows += [
        (1_000, "too small", "en", "tiny"),
        (1_001, None, "en", "wordless"),
        *EDGE_CASE_ROWS,
    ]
    results = []
    for session in (spark, large_spark):
        docs = create_documents_df(session, rows)
        mixed = mix_sources(docs, queries.cycling_weights(docs))
        results.append(mixed.collect())
        rng.shuffle(rows)
    assert len(results[0]) == len(rows)
    assert all(row.size == len(split_words(row.text)) for row in results[0])
    assert_meets_targets(results[0], tolerance=0.5)
    assert_same_rows(*results)
    assert_passed_through(results[0])
    assert explode_copies(mixed).count() == sum(row.copies for row in results[0])


def test_source_without_weight_gets_no_copies_and_large_document_is_not_truncated(
    spark,
):
    docs = create_documents_df(
        spark, [(1, "w " * 500_000, "en", "a"), (2, "w " * 300_000, "en", "b")]
    )
    mixed = mix_sources(
        docs, spark.createDataFrame([("a", 1)], "source string, weight int")
    )
    assert {row.doc_id: row.copies for row in mixed.drop("text").collect()} == {
        1: 2,
        2: 0,
    }


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert mix_sources(docs, queries.cycling_weights(docs)).collect() == []


def test_query_meets_all_targets(spark, sample_dir):
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), tolerance=25)
