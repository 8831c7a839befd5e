"""Set similarity join that matches each pattern to a more frequent near duplicate.

Candidates are generated by prefix and positional filtering (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008), which avoid an all-pairs comparison and have no false
negatives. Three further steps prevent quadratic work on large groups of overlapping patterns:

* The index is grouped into **buckets** by operation, size and position, and the filters are applied
  per bucket. Groups with too few shared operations to match are pruned before pairs are generated.
* One match is enough, so each pattern first probes the few most frequent patterns in each bucket.
  This resolves groups with enough shared operations. Only unmatched patterns probe further.
* In large buckets, patterns are split into more parts than a match can have differences, so at
  least one part must be identical (Deng et al., "An Efficient Partition Based Method for Exact Set
  Similarity Joins", 2015). Adding the part hash to the join key therefore loses no matches.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    row_number,
    transform,
    xxhash64,
)

from spanloom.analytics.patterns import materialize_patterns, with_overlap
from spanloom.functions.records import union_all
from spanloom.operators.skew import lookup_join
from spanloom.sources.scratch import materialize, materialize_with_metrics
from spanloom.sources.sizes import materialize_if_large

_BUCKET_KEYS = ("token", "offer_size", "offer_skipped")
_INITIAL_PROBES = 4
_LARGE_BUCKET_SIZE = 256


def _build_prefix_index(patterns: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each pattern by enough of its rarest operations that any match shares at least one.

    ``skipped`` is the operation's zero-based position in rarest-first order, ``bits`` is a bitmap
    signature of all the pattern's operations, and ``rank`` sorts more frequent patterns first.
    """
    entries = patterns.select(
        "pattern_id", "traces", explode("operation_names").alias("name")
    )
    operation_counts = materialize_if_large(
        entries.groupBy("name").agg(count("*").alias("usage"))
    )
    max_distance = 1 - threshold
    prefix_length = (
        f"size * {max_distance.numerator} div {max_distance.denominator} + 1"
    )
    return (
        lookup_join(entries, operation_counts, ["name"], spread_by=["pattern_id"])
        .groupBy("pattern_id", "traces")
        .agg(
            count("*").alias("size"),
            expr("sort_array(collect_list(struct(usage, name))).name AS rarest_first"),
            expr("bit_xor(shiftleft(1L, pmod(hash(name), 64))) AS bits"),
        )
        .selectExpr(
            "*",
            f"posexplode(slice(rarest_first, 1, int({prefix_length}))) AS (skipped, name)",
        )
        .withColumns(
            {"token": xxhash64("name"), "rank": expr("struct(-traces, pattern_id)")}
        )
        .drop("rarest_first", "name")
    )


def _meets_threshold(overlap_expr: str, threshold: Fraction) -> str:
    """Return a SQL predicate for whether the overlap and pattern sizes meet the Jaccard threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return f"({overlap_expr}) * {numerator + denominator} >= (size + offer_size) * {numerator}"


def _find_candidate_buckets(
    index: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each index entry to the buckets for its operation that could contain a match."""
    bucket_aggs = F.min("offer_rank").alias("best_rank"), count("*").alias("offers")
    buckets = materialize_if_large(candidates.groupBy(*_BUCKET_KEYS).agg(*bucket_aggs))
    # Positional filter: two patterns share no operation rarer than their first common one.
    max_overlap = "least(size - skipped, offer_size - offer_skipped)"
    return (
        lookup_join(index, buckets, ["token"], spread_by=["pattern_id"])
        .filter("best_rank < rank")
        .filter(_meets_threshold(max_overlap, threshold))
    )


def _explode_part_hashes(
    entries: DataFrame, patterns: DataFrame, threshold: Fraction
) -> DataFrame:
    """Explode each entry into one row per part of its pattern, with the part's hash in ``part``.

    The part count is one more than the maximum number of operations by which a matching pattern
    can differ from the candidate.
    """
    max_diff_ratio = (1 - threshold) / threshold
    num_parts = f"int(offer_size * {max_diff_ratio.numerator} div {max_diff_ratio.denominator} + 1)"
    entries = entries.withColumn("parts", expr(num_parts))
    part_hash = "xxhash64(part, filter(tokens, token -> pmod(token, parts) = part))"
    tokens = transform("operation_names", lambda name: xxhash64(name)).alias("tokens")
    pattern_parts = (
        entries.select("pattern_id", "parts")
        .distinct()
        .join(patterns.select("pattern_id", tokens), "pattern_id")
        .withColumn(
            "hashes", expr(f"transform(sequence(0, parts - 1), part -> {part_hash})")
        )
    )
    return materialize(
        entries.join(pattern_parts, ["pattern_id", "parts"])
        .withColumn("part", explode_outer("hashes"))
        .drop("parts", "tokens", "hashes")
    )


def _find_best_matches(
    probes: DataFrame,
    candidates: DataFrame,
    patterns: DataFrame,
    threshold: Fraction,
    join_keys: Sequence[str] = _BUCKET_KEYS,
) -> DataFrame:
    """Return each pattern's most similar match among the candidates in the buckets it probes."""
    max_overlap = "(size + offer_size - bit_count(bits ^ offer_bits)) div 2"
    candidate_pairs = (
        lookup_join(probes, candidates, join_keys, spread_by=["pattern_id"])
        .filter(_meets_threshold(max_overlap, threshold))
        .filter("offer_rank < rank")
        .selectExpr("pattern_id", "traces", "offer_rank.pattern_id AS match_id")
        .distinct()
    )
    return (
        with_overlap(
            materialize_if_large(candidate_pairs), patterns, "pattern_id", "match_id"
        )
        .filter(f"shared * {threshold.denominator} >= union * {threshold.numerator}")
        .groupBy("pattern_id", "traces")
        .agg(
            expr("min_by(match_id, struct(-shared / union, match_id)) AS match_id"),
            expr("max(shared / union) AS similarity"),
        )
    )


def find_similar_patterns(
    spans: DataFrame, min_similarity: float = 0.8, large_shelf: int = _LARGE_BUCKET_SIZE
) -> DataFrame:
    """Match each pattern to a more frequent one with Jaccard similarity >= ``min_similarity``.

    Unmatched patterns are omitted. Buckets with more than ``large_shelf`` entries also use
    partition-based filtering.
    """
    threshold = Fraction(min_similarity).limit_denominator(1_000)
    patterns = materialize_patterns(spans)
    index = materialize(_build_prefix_index(patterns, threshold))
    candidates = index.selectExpr(
        "token",
        *(f"{name} AS offer_{name}" for name in ("size", "skipped", "bits", "rank")),
    )
    probes = _find_candidate_buckets(index, candidates, threshold)

    rank_in_bucket = row_number().over(
        Window.partitionBy(*_BUCKET_KEYS).orderBy("offer_rank")
    )
    top_candidates = candidates.withColumn("place", rank_in_bucket).filter(
        col("place") <= _INITIAL_PROBES
    )
    initial_matches = materialize(
        _find_best_matches(probes, top_candidates, patterns, threshold)
    )
    is_large = col("offers") > large_shelf
    unmatched, metrics = materialize_with_metrics(
        probes.join(initial_matches, "pattern_id", "left_anti"),
        on_large_shelves=count_if(is_large),
    )
    matches = [
        initial_matches,
        _find_best_matches(
            unmatched.filter(~is_large), candidates, patterns, threshold
        ),
    ]
    if metrics["on_large_shelves"]:
        large_probes = unmatched.filter(is_large).drop("skipped", "best_rank", "offers")
        large_buckets = materialize(large_probes.select(*_BUCKET_KEYS).distinct())
        bucket_entries = lookup_join(
            candidates,
            large_buckets,
            _BUCKET_KEYS,
            "left_semi",
            spread_by=["offer_rank"],
        )
        bucket_entries = _explode_part_hashes(
            bucket_entries.select("*", "offer_rank.pattern_id"), patterns, threshold
        )
        join_sides = _explode_part_hashes(
            large_probes, patterns, threshold
        ), bucket_entries.drop("pattern_id")
        matches.append(
            _find_best_matches(
                *join_sides, patterns, threshold, [*_BUCKET_KEYS, "part"]
            )
        )
    return union_all(matches)
