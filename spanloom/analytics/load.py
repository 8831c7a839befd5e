"""Load metrics by app, host and code hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    split,
    struct,
    transform,
    xxhash64,
)

from spanloom.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_to,
    period_start_ms,
    ns_to_ms,
)
from spanloom.operators.repeats import SPAN_KEYS, deduplicate_deliveries
from spanloom.operators.running import RunningAggregate, with_running_aggregates
from spanloom.sources.sinks import write_table
from spanloom.sources.sizes import materialize_if_large

TRACE_SKETCHES = "trace_sketches"

GRAINS_MS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}

# 2^14 registers: at most 16 KiB per sketch, for a standard error below 1%.
_SKETCH_BITS = 14


def _name_prefixes(name: Column) -> Column:
    """Return all dot-delimited prefixes of a name, shortest first."""
    return transform(
        split(name, r"\."),
        lambda _, index: call_function("substring_index", name, lit("."), index + 1),
    )


def aggregate_code_hierarchy(spans: DataFrame) -> DataFrame:
    """Aggregate each app's load by package, class and method, parsed from operation names."""
    named_spans = spans.filter("operation_name != ''")
    node_keys = ["app_name", "path"]
    node_load = (
        named_spans.groupBy("app_name", "operation_name")
        .agg(count("*").alias("spans"), F.sum("request_count").alias("requests"))
        .select(
            "*",
            posexplode(_name_prefixes(col("operation_name"))).alias("index", "path"),
        )
        .groupBy(*node_keys, "index")
        .agg(
            F.sum("spans").alias("spans"),
            F.sum("requests").alias("requests"),
            count("*").alias("operations"),
        )
    )
    # Deduplicate paths within each trace's row so that a task holds one counter per tree node
    # instead of one entry per (trace, node) pair.
    distinct_paths = array_distinct(
        flatten(transform("operation_names", _name_prefixes))
    )
    trace_counts = (
        named_spans.groupBy("app_name", "trace_id")
        .agg(collect_set("operation_name").alias("operation_names"))
        .select("app_name", explode(distinct_paths).alias("path"))
        .groupBy(*node_keys)
        .agg(count("*").alias("traces"))
    )
    return node_load.join(trace_counts, node_keys).selectExpr(
        "app_name",
        "path",
        "index + 1 AS depth",
        "spans",
        "requests",
        "operations",
        "traces",
    )


def compute_peak_concurrency(spans: DataFrame) -> DataFrame:
    """Compute calls started and peak concurrency at call start times, per host and minute."""
    timed_spans = spans.withColumn("start_ms", ns_to_ms("start_ns"))
    deltas = (
        deduplicate_deliveries(
            timed_spans.select(*SPAN_KEYS, "seq", "hostname", "start_ms", "end_ms")
        )
        .filter("start_ms > 0 AND start_ms < end_ms")
        .selectExpr("hostname", "stack(2, start_ms, 1, end_ms, -1) AS (at_ms, change)")
        .groupBy("hostname", "at_ms")
        .agg(F.sum("change").alias("change"), expr("count_if(change > 0) AS started"))
    )
    return (
        with_running_aggregates(
            materialize_if_large(deltas),
            ["hostname"],
            "at_ms",
            running=RunningAggregate("sum", "change"),
        )
        .filter("started > 0")
        .groupBy("hostname", floor_to("at_ms", MINUTE_MS).alias("minute_ms"))
        .agg(
            F.sum("started").alias("started"),
            F.max("running").alias("peak"),
            expr("max_by(at_ms, struct(running, -at_ms)) AS peak_ms"),
        )
    )


def sketch_traces(spans: DataFrame) -> DataFrame:
    """Compute a span count and a mergeable HyperLogLog sketch of trace IDs per app and minute."""
    # Hash first so that empty IDs, which the sketch would otherwise skip, are counted.
    sketch = hll_sketch_agg(xxhash64("trace_id"), _SKETCH_BITS)
    return spans.groupBy(
        "app_name", period_start_ms("start_ns", MINUTE_MS).alias("minute_ms")
    ).agg(count("*").alias("spans"), sketch.alias("sketch"))


def write_trace_sketches(spans: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`sketch_traces` to the ``trace_sketches`` table."""
    return write_table(sketch_traces(spans), f"{output_dir}/{TRACE_SKETCHES}")


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up each app's span count and approximate distinct traces by minute, hour and day."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_to("minute_ms", length_ms).alias("period_ms"),
        )
        for grain, length_ms in GRAINS_MS.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("app_name", "grain", "period_ms")
        .agg(
            F.sum("spans").alias("spans"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("traces"),
        )
    )


def find_heavy_hitters(
    spans: DataFrame,
    dimensions: Sequence[str] = ("trace_id", "operation_name", "hostname"),
    one_in: int = 200,
) -> DataFrame:
    """Return exact counts for dimension values that occur in at least ``1 / one_in`` of spans.

    The first pass keeps ``2 * one_in`` counters per dimension, which guarantees no false negatives.
    The second pass counts only those candidates, so memory use is independent of cardinality.
    """
    coalesced = spans.coalesce(spans.sparkSession.sparkContext.defaultParallelism)
    candidates = coalesced.freqItems(list(dimensions), 0.5 / one_in).toDF(*dimensions)
    candidate_keys = candidates.unpivot(
        [], list(dimensions), "dimension", "names"
    ).select("dimension", explode("names").alias("source_name"))
    return (
        spans.unpivot([], list(dimensions), "dimension", "source_name")
        .join(broadcast(candidate_keys), ["dimension", "source_name"], "left_semi")
        .groupBy("dimension", "source_name")
        .agg(count("*").alias("spans"))
        .withColumn("total_spans", spans.select(count("*")).scalar())
        .filter(col("spans") * one_in >= col("total_spans"))
    )
