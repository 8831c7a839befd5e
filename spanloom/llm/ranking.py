"""Seeded ranking of rows within arbitrarily large groups.

Rows are ordered by ``draw``, a 64-bit hash. Its leading bits partition each group into slices,
which are ranked independently and offset by the total size of the preceding slices. The ranks do
not depend on the number of slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, shiftright

from spanloom.llm.frames import never_broadcast
from spanloom.operators.skew import shuffle_partitions


def _with_slice(df: DataFrame) -> DataFrame:
    slice_bits = shuffle_partitions(df.sparkSession).bit_length() + 1
    return df.withColumn("slice", shiftright("draw", 64 - slice_bits))


def count_slice_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count, as ``members``, for each combination of ``keys`` and slice."""
    return _with_slice(df).groupBy(*keys, "slice").agg(count("*").alias("members"))


def with_rank(
    df: DataFrame, sizes: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by ``draw`` and then ``tiebreakers``.

    ``sizes`` is the result of :func:`count_slice_sizes` on ``df``; any extra columns in it are
    joined onto the output. The ``keys`` must not be null.
    """
    group_window = Window.partitionBy(*keys).orderBy("slice")
    offsets = sizes.withColumn(
        "before", F.sum("members").over(group_window) - col("members")
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy("draw", *tiebreakers)
    return (
        _with_slice(df)
        .join(never_broadcast(offsets), [*keys, "slice"])
        .withColumn("rank", col("before") + row_number().over(slice_window) - 1)
        .drop("slice", "members", "before")
    )
