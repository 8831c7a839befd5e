"""Tests for the inverted multi-index and the cosine similarity join built on it."""

import math

import numpy as np
from pyspark.sql.functions import lit

from spanloom.llm import queries
from spanloom.llm.embedding_dedup import CosineSearch, near_duplicate_vectors
from spanloom.llm.multi_index import MultiIndex
from tests.llm.corpus import PASSTHROUGH_COLUMNS, connected_components
from tests.support.comparison import assert_same_rows


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in PASSTHROUGH_COLUMNS))


def reference_duplicate_clusters(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    labels = connected_components(len(vectors), np.argwhere(adjacency).tolist())
    return list(
        zip(range(len(vectors)), adjacency.sum(axis=1).tolist(), labels, strict=True)
    )


def test_traversal_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    unit_vectors = normalize_vectors(rng.standard_normal((200, 9)))
    index = MultiIndex.fit(unit_vectors, 6, rng)
    left_codebook, right_codebook = index.codebooks
    centroids = np.array(
        [[*left, *right] for left in left_codebook for right in right_codebook]
    )
    expected = np.argsort(((unit_vectors[:, None] - centroids) ** 2).sum(axis=2))
    assert np.array_equal(index.traverse(unit_vectors, 36), expected)
    assert np.array_equal(index.traverse(unit_vectors, 4), expected[:, :4])
    assert np.array_equal(index.cells(unit_vectors), expected[:, 0])
    assert index.visits_to_reach(unit_vectors[0], expected[0]).tolist() == list(
        range(1, 37)
    )


def test_links_match_brute_force_with_tiled_dense_cluster_and_edge_cases(large_spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((300, 24))
    noise_scale = np.repeat([0.05, 0.3], [150, 40])[:, None]
    cluster = base_vectors[0] + noise_scale * rng.standard_normal((190, 24))
    vectors = np.concatenate(
        [base_vectors, cluster, base_vectors[1:20] * 3, base_vectors[[20] * 30]]
    )
    invalid = [
        None,
        [],
        [0.0] * 24,
        [None] + [1.0] * 23,
        [math.nan] * 24,
        [math.inf] * 24,
    ] * 2
    low_dim = [
        (2_000, [3.0, 1.0, 0.0]),
        (None, [3.0, 0.0, 1.0]),
        *[(2_001, [-1e300, 0.0, 0.0])] * 2,
    ]
    rows = [*enumerate(vectors.tolist()), *enumerate(invalid, 1_000), *low_dim]
    search = CosineSearch(recall=1.0, block_rows=16)
    result = near_duplicate_vectors(create_embeddings_df(large_spark, rows), search)
    assert_same_rows(
        result.collect(),
        reference_duplicate_clusters(vectors)
        + [(vec_id, 0, vec_id) for vec_id in range(1_000, 1_012)]
        + [(2_000, 1, 2_000), (None, 1, 2_000), (2_001, 1, 2_001), (2_001, 1, 2_001)],
    )


def test_meets_target_recall_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    anchors = normalize_vectors(rng.standard_normal((2_000, 64)))
    noise = rng.standard_normal((2_000, 64))
    orthogonal = normalize_vectors(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.repeat([0.900001, 0.899999], [1_500, 500])[:, None]
    vectors = np.concatenate(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result = near_duplicate_vectors(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    actual = {tuple(row) for row in result.filter("n_links > 0").collect()}
    expected = {row for row in reference_duplicate_clusters(vectors) if row[1]}
    assert actual <= expected
    assert len(actual) >= CosineSearch().recall * len(expected)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(spark):
    jitter = (
        "transform(sequence(1, 8), axis -> axis + hash(id, axis) / 1e11) AS embedding"
    )
    result = near_duplicate_vectors(
        spark.range(60_000).selectExpr("id AS vec_id", jitter)
    )
    assert result.groupBy("n_links", "component_id").count().collect() == [
        (59_999, 0, 60_000)
    ]


def test_empty_input(spark):
    assert near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "embeddings").sort("vec_id").collect()
    ids = [row.vec_id for row in rows]
    expected = reference_duplicate_clusters(np.array([row.embedding for row in rows]))
    assert_same_rows(
        queries.duplicate_embeddings(spark, sample_dir).collect(),
        [(ids[i], n_links, ids[label], i == label) for i, n_links, label in expected],
    )
