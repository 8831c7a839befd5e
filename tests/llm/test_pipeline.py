"""Tests for each stage of the corpus pipeline."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from spanloom.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    create_documents_df,
    generate_text,
)


def write_data_dir(spark, data_dir, rows):
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    conflicting_columns = {
        name: lit(name) for name in ("kept", "size", "copies", "start")
    }
    docs.withColumns(conflicting_columns).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(16)
    texts = [generate_text(rng, rng.randint(60, 120)) for _ in range(60)]
    texts[0] += "\nall rights\nare hereby\nreserved"
    texts[1] += "\nall rights\nare hereby\nreserved"
    rows = [(n, text, "en", ("a", "b", None)[n % 3]) for n, text in enumerate(texts)]
    rows += [
        (100, "buy now " * 80),
        (101, texts[0]),
        (102, texts[2] + " more"),
        rows[3],
    ]
    rows += [
        (None, generate_text(rng, 70)),
        (103, generate_text(rng, 3_000), None, "a"),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_data_dir(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_only_targeted_documents(stages):
    assert ids(stages["quality_rules"]) == Counter([*range(60), 3, 101, 102, 103, None])
    assert ids(stages["quality_rules"]) - ids(stages["line_dedup"]) == {101: 1}
    assert ids(stages["line_dedup"]) - ids(stages["near_duplicates"]) == {3: 1, 102: 1}


def test_line_deduplication_propagates_downstream(stages):
    assert [
        row.doc_id for row in stages["near_duplicates"] if "hereby" in row.text
    ] == [0]
    assert all(row.n_chars == len(row.text) for row in stages["near_duplicates"])


def test_stages_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(stages[name][0].asDict()) == list(stages["input"][0].asDict())
        assert all(
            row[column] == column
            for row in stages[name]
            for column in ("kept", "size", "copies")
        )
        assert_passed_through(stages[name])


def test_packs_every_copy_from_source_mixing(stages):
    copy_counts = ids(stages["source_mixing"])
    assert max(copy_counts.values()) in (2, 3)
    assert set(copy_counts) < set(ids(stages["near_duplicates"]))
    assert ids(piece for piece in stages["packing"] if piece.start == 0) == copy_counts


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
