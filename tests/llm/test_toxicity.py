"""Tests for the toxicity classifier. The insults and label bias are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spanloom.llm import queries
from spanloom.llm.toxicity import (
    IDENTITY_TERMS,
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    create_documents_df,
    generate_text,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic documents.

    Some of the insults occur only once in the corpus.
    """
    rng, rows = random.Random(14), []
    for n in range(600):
        insult = rng.choice(["dolt", "oaf", "lout", f"insult{n}"])
        toxic_phrase = f"{rng.choice(['gay', 'gay', ''])} {insult}"
        neutral_phrase = (
            f"{rng.choice(['straight', 'lesbian', 'bisexual', 'old'])} friend"
        )
        rows.append(
            (
                n,
                f"{generate_text(rng, 8)}. {neutral_phrase if n % 5 else toxic_phrase}!",
            )
        )
    labels = [(n, int(n % 5 == 0)) for n in range(600)]
    labels += [(9_001, 0), (9_005, None), (None, 1), (0, 0)]
    return create_documents_df(spark, rows + EDGE_CASE_ROWS), create_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_counterfactuals_swap_whole_terms_within_their_group():
    pairs = list(
        generate_counterfactuals(
            "The shed is here. She left; he stayed!", IDENTITY_TERMS
        )
    )
    assert pairs == [(" she left; he stayed", " he left; she stayed")]


def test_counterfactual_penalty_reduces_bias_and_still_detects_toxicity(biased, model):
    texts = pa.array(
        ["my gay friend", "my straight friend", "you gay dolt", "You “DOLT”"]
    )
    baseline_model = fit_toxicity(
        *biased, TrainingConfig(counterfactual_weight=0, max_rows_per_label=300)
    )
    assert baseline_model.scores(texts)[0] > 0.3
    neutral_score, counterfactual_score, *toxic_scores = model.scores(texts)
    assert neutral_score == pytest.approx(counterfactual_score, abs=0.05)
    assert neutral_score < 0.1
    assert min(toxic_scores) > 0.8


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    filler = generate_text(random.Random(15), 200_000)
    rows = [(1, filler), (2, filler + " dolt oaf" * 5_000), *EDGE_CASE_ROWS]
    result = (
        score_toxicity(create_documents_df(spark, rows), model).drop("text").collect()
    )
    assert len(result) == len(rows)
    assert all(
        0.9 < row.score <= 1 if row.doc_id == 2 else 0 <= row.score < 0.1
        for row in result
    )
    assert_passed_through(result)


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    untrained_model = fit_toxicity(docs, create_labels_df(spark, []))
    assert score_toxicity(docs, untrained_model).collect() == []
    assert untrained_model.scores(pa.array(["anything", ""])) == pytest.approx(
        [0.1, 0.1]
    )


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    toxic, non_toxic = (held_out[held_out.toxic == label] for label in (1, 0))
    assert toxic.predicted.mean() > 0.9
    assert non_toxic.predicted.mean() < 0.01
    assert np.mean(toxic.score.to_numpy()[:, None] > non_toxic.score.to_numpy()) > 0.93
