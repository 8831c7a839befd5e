"""Generate candidate buckets for a Jaccard similarity join using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set
is represented by a sketch of MinHash tokens. A bucket samples about ``1 / threshold`` sketch
positions and, for each one, partitions its sets by the token at that position. Similar sets tend
to stay together on at least one path, while dissimilar sets are separated. A bucket that is small,
or too uniform to shrink by splitting, becomes a leaf whose members are compared by brute force.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
)

from spanloom.functions.records import union_all
from spanloom.llm.arrays import index_range
from spanloom.llm.frames import never_broadcast
from spanloom.operators.skew import salted_join
from spanloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

SKETCH_TOKENS = 64
TOKEN_BYTES = 2

# Splits before the first bucket size check. Short tokens need this many to distinguish sets.
_UNCHECKED_DEPTH = 3

# Recursion depth used to estimate the initial number of runs. Deeper recursion triggers more runs.
_EXPECTED_DEPTH = 8

# A bucket is uniform if two random members' similarity reaches this fraction of the threshold.
_UNIFORM_SHARE = 0.8


@dataclass(frozen=True)
class PathSearch:
    """Parameters for a Chosen Path search.

    Pairs with similarity ``threshold`` are found with probability ``recall``, and more similar
    pairs with higher probability. Buckets of up to ``leaf_size`` sets are not split further.
    """

    threshold: float = 0.8
    recall: float = 0.995
    leaf_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1
            and 0 < self.recall <= 0.99999
            and self.leaf_size > 1
        ):
            raise ValueError(f"threshold, recall or leaf_size is out of range: {self}")

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the matching token count for a pair at the threshold."""
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens required to compare two texts."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), (1 - self.recall) / 1_000
            )
        )

    def recall_after(self, depths: list[int]) -> float:
        """Return a lower bound on recall at the threshold after runs of the given ``depths``."""
        match_rate = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        num_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_survival = [np.ones_like(match_rate)]
        for _ in range(max(depths, default=0)):
            p_fail = 1 - match_rate * p_survival[-1]
            p_survival.append(
                1 - p_fail**num_children * (1 - p_extra_child + p_extra_child * p_fail)
            )
        p_miss = math.prod(
            (1 - p_survival[depth] for depth in depths), start=p_survival[0]
        )
        return float(
            ((1 - p_miss) * self._agreement_odds())[self.min_agreement :].sum()
        )


def _get_sketch_token(sketch: Column | str, position: Column) -> Column:
    return substring(sketch, (position * TOKEN_BYTES + 1).cast("int"), TOKEN_BYTES)


def _split_buckets(members_df: DataFrame, search: PathSearch) -> DataFrame:
    """Assign each member to a child bucket per sampled position, seeded by the ``bucket`` ID."""
    random_fraction = pmod(xxhash64("bucket"), lit(2**20)) / 2**20
    num_children = floor(1 / search.threshold + random_fraction).cast("int")
    position = pmod(xxhash64("bucket", "child"), lit(SKETCH_TOKENS))
    return members_df.withColumn(
        "child", explode(sequence(lit(1), num_children))
    ).select(
        "key",
        "sketch",
        xxhash64("bucket", "child", _get_sketch_token("sketch", position)).alias(
            "bucket"
        ),
    )


def _build_initial_buckets(
    sets_df: DataFrame, run_ids: range, search: PathSearch
) -> DataFrame:
    """Assign sets to their initial buckets and drop singleton buckets.

    Most sets land in singleton buckets, so sketches are joined back only after filtering.
    """
    run_id = explode(sequence(lit(run_ids[0]), lit(run_ids[-1])))
    root_bucket = xxhash64(lit(search.seed), "run")
    members_df = sets_df.withColumn("run", run_id).withColumn("bucket", root_bucket)
    for _ in range(_UNCHECKED_DEPTH):
        members_df = _split_buckets(members_df, search)
    paths_df = members_df.select("bucket", "key")
    shared_buckets_df = never_broadcast(
        materialize(paths_df.groupBy("bucket").count().filter("count > 1"))
    )
    candidates_df = salted_join(
        paths_df, shared_buckets_df, ["bucket"], "left_semi", spread_by=["key"]
    )
    return materialize(candidates_df.join(sets_df.select("key", "sketch"), "key"))


def _classify_buckets(members_df: DataFrame, search: PathSearch) -> DataFrame:
    """Return buckets with at least two members, with a ``leaf`` ID where the recursion ends.

    The leaf ID is the hash of the minimum member key. This merges the nearly identical leaves that
    a group of near-duplicates produces across runs.
    """
    sample_hash = xxhash64("bucket", "key")
    matching_positions = F.filter(
        index_range(lit(SKETCH_TOKENS)),
        lambda i: _get_sketch_token("one", i) == _get_sketch_token("another", i),
    )
    is_uniform = (
        size(matching_positions) >= _UNIFORM_SHARE * search.threshold * SKETCH_TOKENS
    )
    is_leaf = (col("members") <= search.leaf_size) | is_uniform
    return (
        members_df.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.min("key").alias("least"),
            min_by("sketch", sample_hash).alias("one"),
            max_by("sketch", sample_hash).alias("another"),
        )
        .filter("members > 1")
        .select("bucket", when(is_leaf, xxhash64("least")).alias("leaf"))
    )


def _build_bucket_levels(
    sets_df: DataFrame, run_ids: range, search: PathSearch
) -> list[DataFrame]:
    """Execute the runs together and return each level's members with their ``leaf`` ID, if any."""
    members_df = initial_df = _build_initial_buckets(sets_df, run_ids, search)
    levels = []
    while True:
        buckets_df, metrics = materialize_with_metrics(
            _classify_buckets(members_df, search),
            unfinished=count_if(col("leaf").isNull()),
        )
        classified_df = salted_join(
            members_df, never_broadcast(buckets_df), ["bucket"], spread_by=["key"]
        )
        levels.append(materialize(classified_df))
        drop_materialized(buckets_df)
        if not metrics["unfinished"]:
            drop_materialized(initial_df)
            return levels
        members_df = _split_buckets(levels[-1].filter(col("leaf").isNull()), search)


def find_leaves(sets_df: DataFrame, search: PathSearch) -> DataFrame:
    """Return the sorted ``leaves`` of each ``key`` that shares a leaf with another key.

    The search is repeated until it reaches the target recall.
    """
    levels: list[DataFrame] = []
    depths: list[int] = []
    while search.recall_after(depths) < search.recall:
        expected_depth = max([_EXPECTED_DEPTH, *depths])
        recalls = (search.recall_after(depths + [expected_depth] * n) for n in count())
        extra_runs = next(
            n for n, recall in enumerate(recalls) if recall >= search.recall
        )
        new_levels = _build_bucket_levels(
            sets_df, range(len(depths), len(depths) + extra_runs), search
        )
        levels += new_levels
        depths += [_UNCHECKED_DEPTH + len(new_levels) - 1] * extra_runs
    leaves_df = materialize(
        union_all(levels)
        .filter(col("leaf").isNotNull())
        .groupBy("key")
        .agg(sort_array(collect_set("leaf")).alias("leaves"))
    )
    for level_df in levels:
        drop_materialized(level_df)
    return leaves_df
