"""Tests for the Chosen Path similarity join on word shingles."""

import random
from collections import Counter
from itertools import combinations

import pytest

from spanloom.llm import queries
from spanloom.llm.chosen_paths import PathSearch
from spanloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_passed_through,
    connected_components,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support.comparison import assert_same_rows


def shingles(text):
    words = split_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_duplicate_clusters(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    labels = connected_components(len(rows), edges)
    return [(row[0], degrees[i], rows[labels[i]][0]) for i, row in enumerate(rows)]


def apply_random_edits(rng, text, num_edits):
    words = split_words(text)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def test_links_and_clusters_match_brute_force_with_split_buckets_and_tiles(large_spark):
    rng = random.Random(3)
    template, passage, long_text, chain = (
        generate_text(rng, n) for n in (150, 40, 60_000, 200)
    )
    texts = [apply_random_edits(rng, template, rng.randint(0, 3)) for _ in range(60)]
    texts += [f"{passage} {generate_text(rng, 30)}" for _ in range(30)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[:200_000] + generate_text(rng, 30_000),
    ]
    texts += [" ".join(split_words(chain)[i : i + 100]) for i in range(0, 100, 10)]
    texts += ["two words", "two\n\twords ", "Two words"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    search = PathSearch(recall=0.9999, leaf_size=16)
    result = cluster_near_duplicates(
        create_documents_df(large_spark, rows), search=search, block_rows=20
    )
    assert_same_rows(result.collect(), reference_duplicate_clusters(rows))


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng = random.Random(4)
    texts = []
    for pair in range(1_200):
        words = split_words(generate_text(rng, 54))
        texts += [" ".join(words), " ".join(words[: 44 if pair < 1_000 else 43])]
    result = cluster_near_duplicates(
        create_documents_df(spark, enumerate(texts))
    ).filter("n_links > 0")
    linked_ids = [row.doc_id for row in result.collect()]
    assert max(linked_ids) < 2_000
    assert len(linked_ids) >= 2_000 * PathSearch().recall


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(spark):
    template = generate_text(random.Random(17), 60)
    cluster = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id) AS text"
    )
    outlier = spark.createDataFrame(
        [(-1, f"{template} {'x y z ' * 9}")], cluster.schema
    )
    result = (
        cluster_near_duplicates(cluster.union(outlier))
        .groupBy("n_links", "class_id")
        .count()
    )
    assert result.collect() == [(20_000, -1, 20_001)]


def test_estimated_recall_decreases_with_depth_and_increases_with_runs():
    search = PathSearch()
    assert search.recall_after([]) == 0
    assert search.recall_after([1]) == pytest.approx(0.75 * 0.8 + 0.25 * 0.96, abs=1e-3)
    assert (
        search.recall_after([8])
        < search.recall_after([3])
        < search.recall_after([3, 8])
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(random.Random(5), 80)
    rows = [
        (None, text),
        (5, text + " more"),
        (3, text),
        (3, text),
        (1, None),
        (2, None),
        (4, ""),
    ]
    deduplicated = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == [1, 2, 3, 4]
    assert_passed_through(deduplicated)


def test_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(queries.near_duplicates, spark, sample_dir)
