"""Test the ML models against brute-force results, held-out labels and injected faults."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from spanloom.functions.time import MINUTE_MS
from spanloom.models import (
    clustering,
    degradation,
    incidents,
    outliers,
    queries,
    sequences,
)
from tests.support import by_hand
from tests.support.answers import parametrize_queries
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    EPOCH,
    MS,
    SECOND,
    frame,
    read_parquet_rows,
    span,
    create_spans_df,
)


def squared_distances_to_centroids(vectors, weights, clusters):
    """Return the squared distance from each unit vector to every weighted cluster centroid."""
    masks = [clusters == cluster for cluster in range(clusters.max() + 1)]
    centroids = np.array(
        [np.average(vectors[mask], 0, weights[mask]) for mask in masks]
    )
    return 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)


@parametrize_queries("cluster_call_patterns")
def test_assigns_traces_to_nearest_of_twenty_clusters(answer):
    traces_by_pattern = by_hand.group_traces_by_pattern(answer.input_spans())
    ranked = sorted(
        traces_by_pattern,
        key=lambda p: (-len(traces_by_pattern[p]), min(traces_by_pattern[p])),
    )
    operations = list(frozenset().union(*ranked))
    multi_hot = np.array(
        [[operation in pattern for operation in operations] for pattern in ranked]
    )
    vectors = multi_hot / np.linalg.norm(multi_hot, axis=1, keepdims=True)
    weights = np.array([len(traces_by_pattern[pattern]) for pattern in ranked])

    rows = {row.trace_id: row for row in answer.rows}
    clusters = np.array(
        [rows[min(traces_by_pattern[pattern])].cluster_id for pattern in ranked]
    )
    assert len(rows) == weights.sum() and set(clusters) == set(range(20))

    distances = squared_distances_to_centroids(vectors, weights, clusters)
    assigned_distances = distances[np.arange(len(ranked)), clusters]
    for pattern, cluster, distance in zip(
        ranked, clusters, assigned_distances, strict=True
    ):
        for trace_id in traces_by_pattern[pattern]:
            assert rows[trace_id][1:] == (
                len(pattern),
                cluster,
                pytest.approx(distance, abs=1e-6),
            )
    assert (
        np.average(assigned_distances <= distances.min(axis=1) + 1e-9, weights=weights)
        >= 0.95
    )

    baseline_clusters = np.minimum(np.arange(len(ranked)), 19)
    baseline_distances = squared_distances_to_centroids(
        vectors, weights, baseline_clusters
    )
    assert (
        assigned_distances @ weights
        <= baseline_distances[np.arange(len(ranked)), baseline_clusters] @ weights
        + 1e-6
    )


def test_few_patterns_get_separate_clusters_and_centroids_are_saved(spark, tmp_path):
    records = [
        span("t", "A", 0),
        span("u", "A", 0),
        *(span("v", name, 0) for name in "ABCD"),
    ]
    assignments_df = clustering.fit_and_assign(
        create_spans_df(spark, records), str(tmp_path)
    )
    assert sorted(assignments_df.collect()) == [
        ("t", 1, 0, 0),
        ("u", 1, 0, 0),
        ("v", 4, 1, 0),
    ]
    centroids = read_parquet_rows(
        tmp_path / clustering.CENTRES, "cluster_id", "operation_name", "weight"
    )
    assert sorted(centroids) == [(0, "A", 1), *((1, name, 0.5) for name in "ABCD")]


@parametrize_queries("forecast_app_load")
def test_forecast_matches_ridge_regression(answer):
    counts = Counter(
        (record["app_name"], int(record["append_time"].timestamp() // 60))
        for record in answer.input_spans()
    )
    apps, observed_minutes = zip(*counts, strict=True)
    minutes = range(min(observed_minutes) + 2, max(observed_minutes) + 2)
    expected = []
    for app in set(apps):
        x = np.array(
            [
                [1, counts[app, minute - 1], counts[app, minute - 2]]
                for minute in minutes
            ]
        )
        y = [counts[app, minute] for minute in minutes[:-1]]
        predicted = x @ np.linalg.solve(
            x[:-1].T @ x[:-1] + np.diag([0, 1, 1]), x[:-1].T @ y
        )
        rows = zip(minutes, [*y, None], predicted.tolist(), strict=True)
        expected += [(app, minute * MINUTE_MS, *rest) for minute, *rest in rows]
    assert_same_rows(answer.rows, expected)


@parametrize_queries("flag_degraded_traces")
def test_every_trace_has_latest_label_and_valid_score(answer):
    labeled_reviews = [
        review
        for review in answer.input("trace_reviews")
        if review["degraded"] is not None
    ]
    labeled_reviews.sort(
        key=lambda review: (review["review_time"] or EPOCH, review["degraded"])
    )
    labels = {review["trace_id"]: review["degraded"] for review in labeled_reviews}
    trace_ids = {record["trace_id"] for record in answer.input_spans()}
    expected = [
        (trace_id, labels.get(trace_id), trace_id.endswith(tuple("0123")))
        for trace_id in trace_ids
    ]
    assert_same_rows([row[:3] for row in answer.rows], expected)
    assert all(0 <= row.score <= 1 for row in answer.rows)


def test_degradation_model_meets_auc_threshold_on_held_out_traces(
    spark, data_root, tmp_path
):
    scored_df = queries.flag_degraded_traces(
        spark, f"{data_root}/sf0.1", output=str(tmp_path)
    )
    rows = scored_df.filter("held_out AND label IS NOT NULL").collect()
    pos_scores, neg_scores = (
        np.array([row.score for row in rows if row.label == label]) for label in (1, 0)
    )
    auc = (1 + np.sign(pos_scores[:, None] - neg_scores).mean()) / 2
    assert auc >= 0.8
    reported_auc = dict(
        read_parquet_rows(tmp_path / degradation.QUALITY, "held_out", "area_under_roc")
    )
    assert reported_auc[True] == pytest.approx(auc)


def generate_outage_data(slowdown=20):
    """Generate 30 minutes of requests in which ``db.query`` on ``db-2`` is slow in minutes 10-12."""
    rng, records, reviews = random.Random(1), [], []
    for index in range(1_200):
        minute = index // 40
        trace_id = f"{index:x}"
        host = rng.choice(["db-1", "db-2"])
        is_slow = 10 <= minute <= 12 and host == "db-2"
        start_ms = minute * MINUTE_MS + rng.randrange(1, 50_000)
        query_ms = rng.randrange(8, 12) * (slowdown if is_slow else 1)
        records += [
            span(
                trace_id, "db.query", start_ms * MS, start_ms + query_ms, hostname=host
            ),
            span(
                trace_id,
                "web.get",
                start_ms * MS,
                start_ms + query_ms + 40,
                hostname="web",
            ),
        ]
        if rng.random() < 0.3:
            reviews.append({"trace_id": trace_id, "degraded": is_slow})
    return [*records, {"trace_id": "empty"}, span("unset", "web.get", 0)], reviews


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    records, reviews = generate_outage_data()

    def compute_scores(review_records):
        labels_df = frame(spark, "trace_reviews", review_records)
        scored_df = degradation.fit_and_score(
            create_spans_df(spark, records), labels_df, str(tmp_path)
        )
        return dict(scored_df.select("trace_id", "score").collect())

    held_out = [
        review
        for review in reviews
        if review["trace_id"][-1] in degradation.HELD_OUT_ID_SUFFIXES
    ]
    assert compute_scores(reviews) == compute_scores(
        [review for review in reviews if review not in held_out]
    )
    assert set(compute_scores(held_out).values()) == {0.5}


@pytest.mark.parametrize("slowdown", [20, 3_000])
def test_detects_outage_and_identifies_root_cause(spark, slowdown):
    records, reviews = generate_outage_data(slowdown)
    labels_df = frame(spark, "trace_reviews", reviews)
    rows = incidents.explain_incidents(
        create_spans_df(spark, records), labels_df
    ).collect()
    assert {(row.from_ms, row.until_ms) for row in rows} == {
        (10 * MINUTE_MS, 13 * MINUTE_MS)
    }
    top_candidates = {row.suspect_kind: row.suspect for row in rows if row.place == 1}
    assert top_candidates == {
        "operation_name": "db.query",
        "hostname": "db-2",
        "app_name": "app",
    }


@parametrize_queries("incident_root_causes")
def test_root_cause_counts_are_bounded_by_incident_totals(answer):
    for row in answer.rows:
        assert row.from_ms < row.until_ms and 0 < row.score <= 1
        assert (
            row.expected_traces < row.blamed_traces <= row.degraded_traces <= row.traces
        )


def test_saved_models_score_new_spans(spark, tmp_path):
    train_df = create_spans_df(
        spark, [span(str(trace), "A", SECOND) for trace in range(10)]
    )
    outliers.fit_and_flag(train_df, str(tmp_path))
    sequences.fit_and_score(train_df, str(tmp_path))

    test_df = create_spans_df(
        spark, [span("t", "A", SECOND, 1_016), span("u", "new", SECOND, 9_000)]
    )
    baselines_df = spark.read.parquet(str(tmp_path / outliers.BASELINES))
    assert [
        row.score for row in outliers.find_outliers(test_df, baselines_df).collect()
    ] == [11]
    counts_df = spark.read.parquet(str(tmp_path / sequences.STEP_COUNTS))
    scored_df = sequences.score_sequences(
        sequences.call_sequences(test_df), counts_df
    ).sort("trace_id")
    max_surprisals = [row.worst_surprise for row in scored_df.collect()]
    assert max_surprisals == pytest.approx([math.log(12 / 11), math.log(12)])
