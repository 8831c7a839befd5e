"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from spanloom.llm import jaccard_join, line_dedup, mixing, quality
from spanloom.llm.arrays import WORD_PATTERN
from spanloom.llm.frames import restore_columns, set_aside
from spanloom.llm.queries import cycling_weights, read_table, sequence_layout
from spanloom.sources.scratch import drop_materialized, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows get the same result.
    """
    labels = read_table(spark, sf_dir, "labels")
    evaluated = quality.evaluate_quality(
        set_aside(docs, "doc_id", "text", "lang"), labels
    )
    return restore_columns(evaluated.filter("kept"), docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and drop documents left with no words as a result.

    ``n_chars`` is recomputed. Null and empty texts pass through, and duplicate rows get the same
    result.
    """
    cleaned = line_dedup.remove_repeated_lines(
        set_aside(docs, "doc_id", "text", "n_chars")
    )
    retained = cleaned.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return restore_columns(
        retained.withColumn("n_chars", length("text").cast("long")), docs
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster; texts with no words are never matched."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero to three times.

    Null is treated as a regular source, and texts with no words are dropped.
    """
    mixed = mixing.mix_sources(
        set_aside(docs, "doc_id", "text", "source"), cycling_weights(docs)
    )
    return restore_columns(mixing.explode_copies(mixed), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. Null text is treated as empty."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = source = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous is not source:
            drop_materialized(previous)
    return docs
