"""Data skew handling that keeps joins and sorts parallel when one key has many of the rows.

Aggregations need no special handling, because Spark partially aggregates hot keys before the
shuffle. Joins and window functions do, and adaptive query execution cannot split either when it
follows an aggregation. These optimizations affect only the physical plan, never the result.
"""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from spanloom.settings import HOT_KEY_ROWS, SORT_BYTES_PER_TASK
from spanloom.sources.scratch import materialize, materialize_with_metrics
from spanloom.sources.sizes import input_bytes, is_small

logger = logging.getLogger(__name__)

# Maximum number of hot keys to inline in the plan. Above this, a table of hash slots is used.
_MAX_INLINE_KEYS = 1_000
_SLOTS_PER_KEY = 16
_MAX_SLOTS = 2**20

# Allow one slice per this many stored bytes, even if the session has few shuffle partitions.
_SLICE_BYTES = 2**26

# Expected number of sampled rows for a key right at the hot-key threshold.
_TARGET_SAMPLE_HITS = 100

# Stored bytes to sample per slice when estimating range boundaries.
_PROBE_BYTES = 2**16

# Maximum number of slices to compute during materialization, which bounds the task result size.
_NUM_QUANTILES = 1_000

# Allowed error in a range boundary, as a fraction of a slice.
_BOUNDARY_ERROR = 0.25

# Using several splits per task evens out hash partitioning collisions.
_SPLITS_PER_TASK = 4


class HotKeys(NamedTuple):
    """Expressions for whether a row's key is hot (``is_hot``) and its split count (``pieces``).

    Both compare hashes, so they apply to any table with key columns of the same names and types.
    """

    is_hot: Column
    pieces: Column


class Slicing(NamedTuple):
    """A DataFrame's ``hot`` keys, if any, and its range boundaries (``cuts``), if known."""

    hot: HotKeys | None = None
    cuts: Sequence[float] | None = None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, slices: int) -> int:
    """Return the number of tasks to use for the given number of slices."""
    return max(shuffle_partitions(spark), slices // _SPLITS_PER_TASK)


def repartition_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    like: DataFrame | None = None,
    weight: int = 1,
) -> DataFrame:
    """Repartition by ``keys``, so that more input produces more partitions instead of larger ones.

    The partition count is based on the input size of ``like`` if given, or of ``rows`` otherwise.
    For large inputs, it is multiplied by ``weight``.
    """
    spark = rows.sparkSession
    reference_df = rows if like is None else like
    if is_small(reference_df) or (size_bytes := input_bytes(reference_df)) == math.inf:
        return rows.repartition(*keys)
    partitions_by_size = math.ceil(size_bytes / SORT_BYTES_PER_TASK.get(spark))
    return rows.repartition(
        weight * max(shuffle_partitions(spark), partitions_by_size), *keys
    )


def _max_splits(rows: DataFrame) -> int:
    size_bytes = input_bytes(rows)
    splits_by_size = (
        math.ceil(size_bytes / _SLICE_BYTES) if size_bytes < math.inf else 0
    )
    return max(_SPLITS_PER_TASK * shuffle_partitions(rows.sparkSession), splits_by_size)


def _splits_by_slot(hot_keys_df: DataFrame, key_hash: str) -> Column:
    """Look up split counts for any number of hot keys in a materialized array of bounded length.

    Each key gets the highest split count in its hash slot. Splitting a non-hot key is harmless.
    """
    hot_keys_df, metrics = materialize_with_metrics(hot_keys_df, keys=count("*"))
    num_slots = min(_SLOTS_PER_KEY * metrics["keys"], _MAX_SLOTS)
    slot_splits = (
        hot_keys_df.selectExpr(f"pmod(key_hash, {num_slots}) AS slot", "pieces")
        .union(hot_keys_df.sparkSession.range(num_slots).selectExpr("id", "1"))
        .groupBy("slot")
        .agg(F.max("pieces").alias("pieces"))
        .selectExpr("sort_array(collect_list(struct(slot, pieces))).pieces AS pieces")
    )
    return materialize(slot_splits).scalar()[
        expr(f"int(pmod({key_hash}, {num_slots}))")
    ]


def hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    allowance: int = 1,
    at_most: float = math.inf,
) -> HotKeys | None:
    """Sample ``rows`` to detect keys with too many rows for one task. Return None if there are none.

    ``allowance`` multiplies the hot-key row threshold. ``at_most`` is a known upper bound on rows
    per key; sampling is skipped if it is within the threshold.
    """
    threshold = allowance * HOT_KEY_ROWS.get(rows.sparkSession)
    if at_most <= threshold or is_small(rows):
        return None
    fraction = min(1.0, _TARGET_SAMPLE_HITS / threshold)
    key_hash = f"xxhash64({', '.join(keys)})"
    num_splits = least(ceil(col("tasks") * _SPLITS_PER_TASK), lit(_max_splits(rows)))
    hot_keys_df = (
        rows.selectExpr(f"{key_hash} AS key_hash")
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .agg((count("*") / (threshold * fraction)).alias("tasks"))
        .filter("tasks > 1")
        .select("key_hash", num_splits.cast("int").alias("pieces"))
    )
    top_keys = hot_keys_df.orderBy(desc("pieces")).take(_MAX_INLINE_KEYS + 1)
    if not top_keys:
        return None
    logger.info("spreading the hot values of %s", ", ".join(keys))
    if len(top_keys) > _MAX_INLINE_KEYS:
        num_splits = _splits_by_slot(hot_keys_df, key_hash)
        return HotKeys(num_splits > 1, num_splits)
    hashes = ", ".join(f"{key.key_hash}L" for key in top_keys)
    split_counts = ", ".join(str(key.pieces) for key in top_keys)
    is_hot = expr(f"{key_hash} IN ({hashes})")
    num_splits = expr(
        f"map_from_arrays(array({hashes}), array({split_counts}))[{key_hash}]"
    )
    return HotKeys(is_hot, when(is_hot, num_splits).otherwise(1))


def join_with_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys | None,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a :func:`salted_join` using the precomputed :func:`hot_keys` of ``rows``."""
    if hot is None:
        return rows.join(lookup_df, list(keys), how)
    salt = pmod(xxhash64(*spread_by), hot.pieces).cast("int")
    all_salts = explode(sequence(lit(0), col("_salt") - 1))
    replicated_df = lookup_df.withColumn("_salt", hot.pieces).withColumn(
        "_salt", all_salts
    )
    return (
        rows.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``lookup_df`` to ``rows``, which may be skewed on the join ``keys``.

    Rows with hot keys are salted by their ``spread_by`` columns, and only those keys' lookup rows
    are replicated for each salt. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    Materialize ``rows`` first if it is expensive to scan twice.
    """
    return join_with_hot_keys(
        rows, lookup_df, keys, how, hot_keys(rows, keys), spread_by
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("seq",),
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small, and a :func:`salted_join` otherwise.

    Materialize ``lookup_df`` first if it is much smaller than its input.
    """
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how, spread_by=spread_by)


def _place(rows: DataFrame, order: str) -> Column:
    """Return the numeric range-partitioning key: ``order``, or its first field if it is a struct."""
    order_type = rows.schema[order].dataType
    range_col = (
        f"{order}.{order_type.names[0]}"
        if isinstance(order_type, StructType)
        else order
    )
    return col(range_col).cast("double")


def _quantile_probabilities(slices: int) -> list[float]:
    return [index / slices for index in range(1, slices)]


def _sample_boundaries(
    rows: DataFrame, order: str, only: Column, slices: int | None = None
) -> list[float]:
    slices = slices or _max_splits(rows)
    size_bytes = input_bytes(rows)
    sample_df = rows.withColumn("_place", _place(rows, order)).filter(only)
    if slices * _PROBE_BYTES < size_bytes < math.inf:
        sample_df = sample_df.sample(slices * _PROBE_BYTES / size_bytes, seed=0)
    return sorted(
        set(
            sample_df.approxQuantile(
                "_place", _quantile_probabilities(slices), _BOUNDARY_ERROR / slices
            )
        )
    )


def plan_slicing(
    rows: DataFrame, keys: Sequence[str], order: str, *, at_most: float = math.inf
) -> Slicing:
    """Compute the :func:`hot_keys` and the range boundaries of ``order`` for reuse across steps."""
    hot = hot_keys(rows, keys, at_most=at_most)
    return (
        Slicing()
        if hot is None
        else Slicing(hot, _sample_boundaries(rows, order, hot.is_hot))
    )


def materialize_group(
    rows: DataFrame, order: Sequence[Column]
) -> tuple[DataFrame, int, Slicing]:
    """Materialize rows that share one key, computing their count and slicing in the same pass.

    The ``order`` columns must uniquely identify a row. Range boundaries use the first column.
    """
    slices = _max_splits(rows)
    size_bytes = input_bytes(rows)
    # If the input size is unknown or very large, defer sampling until after materialization.
    is_sampled = lit(False)
    if 0 < size_bytes < math.inf and slices <= _NUM_QUANTILES:
        is_sampled = pmod(xxhash64(*order), lit(size_bytes)) < slices * _PROBE_BYTES
    sampled_value = when(is_sampled, order[0].cast("double"))
    quantiles = percentile_approx(
        sampled_value, _quantile_probabilities(slices), int(slices / _BOUNDARY_ERROR)
    )
    materialized_df, metrics = materialize_with_metrics(
        rows, count=count("*"), cuts=quantiles
    )
    row_count = metrics["count"]
    boundaries = metrics["cuts"]
    if is_small(materialized_df) or row_count <= HOT_KEY_ROWS.get(rows.sparkSession):
        return materialized_df, row_count, Slicing()
    hot = HotKeys(is_hot=lit(True), pieces=lit(slices))
    return (
        materialized_df,
        row_count,
        Slicing(hot, sorted(set(boundaries)) if boundaries else None),
    )


def slice_by_range(
    rows: DataFrame,
    order: str,
    name: str,
    *,
    only: Column | None = None,
    slices: int | None = None,
    cuts: Sequence[float] | None = None,
) -> tuple[DataFrame, int]:
    """Bucket rows into consecutive ranges of ``order`` with roughly equal row counts.

    Returns the rows with a zero-based slice index in column ``name``, and the highest index.
    Rows that do not match the optional ``only`` predicate get index 0. Pass ``cuts`` to reuse
    precomputed range boundaries.
    """
    only = lit(True) if only is None else only
    if cuts is None:
        cuts = _sample_boundaries(rows, order, only, slices)
    if not cuts:
        return rows.withColumn(name, lit(0)), 0

    keyed_df = rows.withColumn("_place", _place(rows, order))
    splits = [-math.inf, *cuts, math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_place", outputCol="_range"
    ).transform(keyed_df)
    slice_index = when(only, col("_range").cast("int")).otherwise(0)
    return bucketed_df.withColumn(name, slice_index).drop("_place", "_range"), len(cuts)
