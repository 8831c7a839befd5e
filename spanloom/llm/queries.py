"""Queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    row_number,
    sha2,
    size,
    transform,
)

from spanloom.llm import (
    chat,
    embedding_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    toxicity,
)
from spanloom.llm.spans import total_length
from spanloom.sources.logs import table_path

# Tokenizer and end-of-document token id used for sequence packing.
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", source_index % 3 + 1)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from the documents, keeping the first occurrence."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by pattern, a digest of those matches, and all spans."""

    def format_spans(spans: Column | str) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs, whole_matches=True).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mixture."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs, cycling_weights(docs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the calibrated quality rules."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return quality.evaluate_quality(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors at cosine similarity >= 0.9 and flag each component's representative."""
    clustered = embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return clustered.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarize each document's removed and kept bytes."""
    docs = read_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_substrings(docs).select(
        "doc_id",
        "n_bytes",
        total_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at word 5-gram Jaccard similarity >= 0.8."""
    clustered = jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    is_representative = col("doc_id").eqNullSafe(col("class_id"))
    return clustered.select(
        "doc_id", "class_id", "n_links", is_representative.alias("kept")
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        docs.select("doc_id", "text"), PACKING_TOKENIZER, end_id=END_OF_DOCUMENT_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.place_pieces(checksummed).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 4,096-token sequences."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as token ids with a loss mask."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 25% holdout."""
    is_holdout = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
