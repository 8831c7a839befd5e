"""Deduplication of redelivered and versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, nullif, struct

from spanloom.operators.skew import lookup_join
from spanloom.sources.sizes import materialize_if_large

SPAN_KEYS = ("trace_id", "span_id")


def deduplicate_deliveries(
    rows: DataFrame, keys: Sequence[str] = SPAN_KEYS
) -> DataFrame:
    """Keep the row with the lowest ``seq`` for each key and add a ``deliveries`` count.

    All columns are shuffled, so select only the ones you need first.
    """
    payload = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(min_by(payload, "seq").alias("first"), count("*").alias("deliveries"))
        .select(*keys, "first.*", "deliveries")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to the ``order`` columns."""
    payload = struct(*(name for name in rows.columns if name not in keys))
    latest = max_by(payload, struct(*order))
    return rows.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def mark_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``repeat_of``: the ``seq`` of the key's first row for duplicates, and null otherwise."""
    duplicate_keys = (
        rows.groupBy(*keys)
        .agg(F.min("seq").alias("repeat_of"), count("*").alias("deliveries"))
        .filter("deliveries > 1")
        .drop("deliveries")
    )
    return lookup_join(
        rows, materialize_if_large(duplicate_keys), keys, "left"
    ).withColumn("repeat_of", nullif("repeat_of", "seq"))
