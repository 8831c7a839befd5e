"""In-memory processing of size-bounded groups.

Almost all traces are small enough that a few array operations can replace many joins. Callers
use this approach for groups verified to be small and fall back to joins for the rest.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from spanloom.operators.skew import lookup_join
from spanloom.settings import HOT_KEY_ROWS
from spanloom.shipping import register_pickle_by_value
from spanloom.sources.scratch import materialize_with_metrics
from spanloom.sources.sizes import is_small

register_pickle_by_value(__name__)


def split_off_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups within the hot-key threshold and ``max_rows``, and larger groups.

    Returns ``(df, None)`` if the input is small or no group exceeds the limit.
    """
    if is_small(df):
        return df, None
    limit = min(HOT_KEY_ROWS.get(df.sparkSession), max_rows)
    large_groups, metrics = materialize_with_metrics(
        df.groupBy(*keys).count().filter(col("count") > limit), groups=count("*")
    )
    if not metrics["groups"]:
        return df, None
    return lookup_join(df, large_groups, keys, "left_anti"), lookup_join(
        df, large_groups, keys, "left_semi"
    )


def _compute_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(len(table), dtype=bool)
    for key in keys:
        key_changed[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
    return np.cumsum(key_changed)


def map_whole_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``kernel`` to Arrow tables that contain only complete groups.

    Unlike ``applyInArrow``, one call covers thousands of small groups. The kernel's second
    argument holds each row's zero-based group ID.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            group_ids = _compute_group_ids(table, keys)
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start:
                yield from kernel(
                    table[:last_group_start], group_ids[:last_group_start]
                ).to_batches()
            pending = table[last_group_start:].to_batches()
        if pending:
            table = pa.Table.from_batches(pending)
            yield from kernel(table, np.zeros(len(table), dtype=np.int64)).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
