"""Mix sources to target weights with token-level precision, without splitting documents.

Each source first contributes full epochs. Filling the rest of its budget is a subset-sum problem,
which is solved on the source's document length histogram rather than on individual documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from spanloom.llm.arrays import WORD_PATTERN
from spanloom.llm.frames import restore_columns, set_aside, text_or_empty
from spanloom.llm.ranking import count_slice_sizes, with_rank
from spanloom.operators.skew import lookup_join
from spanloom.shipping import register_pickle_by_value
from spanloom.sources.scratch import materialize

register_pickle_by_value(__name__)

# The portion of a budget reserved for the knapsack grows until the budget is met exactly, up to
# this many tokens beyond the longest document. This bounds the dynamic programming table.
_MAX_RESERVE = 2**20

_LENGTH_GROUP_KEYS = ["source_key", "size"]


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's document count into chunks of 1, 2, 4, ... that can sum to any count."""
    max_counts = np.minimum(counts, capacity // lengths)
    for index in np.argsort(-counts, kind="stable"):
        remaining, chunk_size = int(max_counts[index]), 1
        while remaining:
            yield index, min(chunk_size, remaining)
            remaining = remaining - min(chunk_size, remaining)
            chunk_size = 2 * chunk_size


def _solve_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return per-length quotas, capped by ``counts``, whose token total is closest to ``budget``."""
    gcd = int(np.gcd.reduce(lengths))
    lengths = lengths // gcd
    target = round(budget / gcd)
    capacity = target + min(target, int(lengths.max()))
    # For each reachable sum, record the chunk that first reached it.
    backpointers = np.full(capacity + 1, -1, np.int32)
    reachable = np.arange(capacity + 1) == 0
    chunks = []
    for index, chunk_size in _binary_split_counts(lengths, counts, capacity):
        if reachable[target]:
            break
        n_tokens = int(lengths[index]) * chunk_size
        new_sums = (
            np.flatnonzero(reachable[:-n_tokens] & ~reachable[n_tokens:]) + n_tokens
        )
        reachable[new_sums], backpointers[new_sums] = True, len(chunks)
        chunks.append((index, chunk_size))

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums * gcd - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        index, chunk_size = chunks[backpointers[total]]
        quotas[index] += chunk_size
        total -= lengths[index] * chunk_size
    return quotas


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate up to ``budget`` proportionally, carrying rounding remainders to shorter lengths."""
    total_tokens = int(lengths @ counts)
    quotas = np.zeros_like(counts)
    cumulative_tokens = 0
    allocated_tokens = 0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_tokens += length * count
        quotas[index] = min(
            count,
            (cumulative_tokens * budget // total_tokens - allocated_tokens) // length,
        )
        allocated_tokens += length * int(quotas[index])
    return quotas


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return how many documents of each positive length to select to meet a token ``budget``.

    All but a reserve is allocated proportionally, which preserves the source's length
    distribution. A bounded knapsack fills the rest exactly, or as closely as whole documents allow.
    """
    max_length = int(lengths.max())
    reserve = min(max_length, _MAX_RESERVE)
    while True:
        quotas = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
        quotas += _solve_knapsack(
            lengths, counts - quotas, budget - int(lengths @ quotas)
        )
        is_optimal = 2 * abs(int(lengths @ quotas) - budget) <= np.gcd.reduce(lengths)
        if is_optimal or reserve >= min(budget, max_length + _MAX_RESERVE):
            return quotas
        reserve = min(8 * reserve, max_length + _MAX_RESERVE)


def _compute_source_quotas(histogram: pa.Table) -> pa.Table:
    histogram = histogram.sort_by("size")
    lengths, counts = (histogram[name].to_numpy() for name in ("size", "documents"))
    quotas = fit_budget(lengths, counts, histogram["remainder"][0].as_py())
    return histogram.select(_LENGTH_GROUP_KEYS).append_column("quota", pa.array(quotas))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess above a source's epoch cap."""
    token_cap = col("source_size") * max_epochs
    weight = col("weight")
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (token_cap <= weight * tokens_per_weight)
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, token_cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(token_cap.cast("double"), weight * tokens_per_weight)
            )
        tokens_per_weight = max(
            tokens_per_weight,
            (total_tokens * budget_share - capped_tokens) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _source_key() -> Column:
    """Build a null-safe join key from the ``source`` column."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document give every source its target token share.

    ``weights`` has ``source`` and ``weight`` columns; a source whose weight is missing, null or
    negative gets no tokens. The total budget is ``budget_share`` of the corpus's tokens, and each
    source is capped at ``max_epochs`` times its own token count. ``size`` is an expression that
    counts the tokens in ``text`` and defaults to the word count. Among documents of equal length,
    those that get an extra copy are sampled using ``seed``, independently of partitioning.

    Returns every row with its ``size``, its source's ``source_size`` and ``target``, its
    ``copies``, and the tokens it contributes (``taken``). Other columns pass through, unless they
    have one of those names. Null is treated as a source of its own. A document with no tokens,
    such as one with a null text, gets zero copies. Rows with null ids and duplicate rows are
    treated as ordinary documents. Empty input returns an empty result.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)) if size is None else size
    rows = set_aside(docs, "doc_id", "text", "source").withColumns(
        {
            "source_key": _source_key(),
            "size": greatest(size.cast("long"), lit(0)),
            "draw": xxhash64(lit(seed), "doc_id", "text"),
        }
    )
    slice_sizes = materialize(count_slice_sizes(rows, _LENGTH_GROUP_KEYS))
    histogram = slice_sizes.groupBy(*_LENGTH_GROUP_KEYS).agg(
        F.sum("members").alias("documents")
    )

    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    weighted_sources = materialize(
        histogram.groupBy("source_key")
        .agg(F.sum(col("size") * col("documents")).alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    sources = _with_targets(weighted_sources, budget_share, max_epochs).selectExpr(
        "source_key",
        "source_size",
        "target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )
    # A source of n tokens has fewer than sqrt(2n) distinct lengths, so its histogram fits one task.
    quotas = materialize(
        lookup_join(
            histogram.filter("size > 0"), sources, ["source_key"], spread_by=["size"]
        )
        .groupBy("source_key")
        .applyInArrow(
            _compute_source_quotas, "source_key string, size long, quota long"
        )
    )
    plan = lookup_join(
        slice_sizes, sources, ["source_key"], spread_by=["size", "slice"]
    )
    ranked = with_rank(
        rows,
        plan.join(quotas, _LENGTH_GROUP_KEYS, "left"),
        _LENGTH_GROUP_KEYS,
        ["doc_id"],
    )
    copies = col("epochs") + (col("rank") < col("quota")).cast("long")
    mixed = ranked.withColumn("copies", coalesce(copies, lit(0))).withColumn(
        "taken", col("copies") * col("size")
    )
    return restore_columns(
        mixed, docs, "size", "source_size", "target", "copies", "taken"
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per ``copy``, numbered from 1."""
    return mixed.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
