"""Input size estimates for DataFrames, and the execution plan choices based on them."""

import math

from pyspark.sql import DataFrame

from spanloom.settings import SMALL_INPUT_BYTES
from spanloom.sources.scratch import materialize

_UNKNOWN_BYTES = 2**63 - 1
_MIN_BYTES_PER_TASK = 2**18

# Typical maximum size of a Parquet row group, which Spark cannot split across tasks.
_ROW_GROUP_BYTES = 2**27


def input_bytes(df: DataFrame) -> float:
    """Return the stored size of all inputs of ``df``, or infinity if unknown. Triggers no job."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    # Deduplicate scans so that a table read several times is counted once.
    table_sizes = {
        (scan.semanticHash(), int(scan.stats().sizeInBytes()))
        for scan in map(scans.apply, range(scans.size()))
    }
    total_bytes = sum(size_bytes for _, size_bytes in table_sizes)
    return total_bytes if total_bytes < _UNKNOWN_BYTES else math.inf


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is small enough to fit in a single task."""
    return input_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is so small that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a log before expensive work if it may have fewer row groups than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    num_tasks = int(min(num_cores, size_bytes / _MIN_BYTES_PER_TASK))
    return (
        df.repartition(num_tasks, "seq")
        if num_tasks > max(1, size_bytes / _ROW_GROUP_BYTES)
        else df
    )
