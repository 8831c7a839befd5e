"""Structural analyses of call trees: span positions, missing spans and call order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    replace,
    struct,
    when,
    xxhash64,
)

from spanloom.calltrees.ancestry import add_cyclic_walk_lengths, resolve_ancestry
from spanloom.calltrees.spans import (
    TIME_COLUMNS,
    get_child_spans,
    is_root,
    prepare_tree_spans,
    with_parent,
)
from spanloom.functions.text import hex_id
from spanloom.operators.repeats import SPAN_KEYS
from spanloom.operators.running import RunningAggregate, with_running_aggregates
from spanloom.operators.skew import lookup_join
from spanloom.sources.scratch import materialize, materialize_with_metrics
from spanloom.sources.sizes import materialize_if_large


def find_incomplete_trees(raw_spans: DataFrame) -> DataFrame:
    """Return traces with no root, multiple roots or orphans (spans whose parent is missing)."""
    is_orphan = ~is_root() & col("parent").isNull()
    return (
        with_parent(prepare_tree_spans(raw_spans), "seq")
        .groupBy("trace_id")
        .agg(
            count("*").alias("spans"),
            count_if(is_root()).alias("roots"),
            count_if(is_orphan).alias("orphans"),
            count_distinct(when(is_orphan, col("parent_span_id"))).alias(
                "missing_parents"
            ),
        )
        .filter("orphans > 0 OR roots != 1")
        .withColumn("trace_id", hex_id("trace_id"))
    )


def compute_tree_positions(raw_spans: DataFrame) -> DataFrame:
    """Return each span's depth, topmost ancestor and ``status`` (rooted, orphaned or cyclic)."""
    status = expr("CASE WHEN rooted THEN 'rooted' WHEN NOT rooted THEN 'orphaned' END")
    return resolve_ancestry(prepare_tree_spans(raw_spans)).select(
        hex_id("trace_id").alias("trace_id"),
        hex_id("span_id").alias("span_id"),
        coalesce(status, lit("cyclic")).alias("status"),
        hex_id("top_span_id").alias("top_span_id"),
        "depth",
    )


def extract_trace_steps(raw_spans: DataFrame) -> DataFrame:
    """Return each trace's ordered caller-to-callee steps, merging repeated calls into one step."""
    steps = (
        get_child_spans(
            prepare_tree_spans(raw_spans, "operation_name", *TIME_COLUMNS),
            "operation_name",
        )
        .groupBy(
            "trace_id",
            col("parent.operation_name").alias("caller_operation"),
            col("operation_name").alias("callee_operation"),
        )
        .agg(
            count("*").alias("calls"),
            F.min("start_ns").alias("start_ns"),
            F.max("end_ns").alias("end_ns"),
            F.min("seq").alias("first_seq"),
        )
    )
    with_sort_key = materialize_if_large(
        steps.withColumn("place", struct("start_ns", "first_seq"))
    )
    return with_running_aggregates(
        with_sort_key, ["trace_id"], "place", step_no=RunningAggregate("sum", lit(1))
    ).select(
        hex_id("trace_id").alias("trace_id"),
        col("step_no").cast("int"),
        "caller_operation",
        "callee_operation",
        "calls",
        *TIME_COLUMNS,
    )


def build_folded_stacks(raw_spans: DataFrame) -> DataFrame:
    """Build flame graph input: span count, trace count and duration per call stack from a root.

    Spans are grouped by a stack digest, the XOR of the hashes of each frame's name and depth.
    The distinct stacks form their own tree, which is traversed to build each stack string once.
    """
    frame_name = replace("operation_name", lit(";"), lit(":"))
    spans = prepare_tree_spans(raw_spans, "operation_name", *TIME_COLUMNS).withColumn(
        "frame", xxhash64(frame_name)
    )
    duration_ns = expr("greatest(end_ns - start_ns, 0) AS duration_ns")
    frames = spans.select(*SPAN_KEYS, "seq", "parent_span_id", "frame", duration_ns)
    frame_digest = "xxhash64(frame, level)"
    rooted_frames = (
        resolve_ancestry(frames)
        .filter("rooted")
        .select(*frames.columns, (col("depth") + 1).alias("level"))
        .withColumn("stack", expr(frame_digest))
    )
    stacks = materialize_if_large(
        resolve_ancestry(materialize_if_large(rooted_frames), inherit="stack", by="^")
        .groupBy("stack", "frame", "level")
        .agg(
            count("*").alias("spans"),
            count_distinct("trace_id").alias("traces"),
            F.sum("duration_ns").alias("total_ns"),
        )
    )
    name_lookup = materialize_if_large(
        spans.select("frame", frame_name.alias("name")).distinct()
    )
    metric_columns = ("spans", "traces", "total_ns")
    stack_tree = lookup_join(
        stacks, name_lookup, ["frame"], spread_by=["stack"]
    ).selectExpr(
        "X'' AS trace_id",
        "unhex(hex(stack)) AS span_id",
        f"if(level > 1, unhex(hex(stack ^ {frame_digest})), NULL) AS parent_span_id",
        "stack AS seq",
        "if(level > 1, ';', '') || name AS call_stack",
        *metric_columns,
    )
    return resolve_ancestry(
        materialize(stack_tree), inherit="call_stack", by="||"
    ).select("call_stack", (col("depth") + 1).alias("depth"), *metric_columns)


def find_failure_origins(raw_spans: DataFrame) -> DataFrame:
    """Count the failures originating in each operation and measure how far up they propagate.

    An origin is a failed span with no failed callee. Its chain consists of the span itself and its
    consecutive failed ancestors.
    """
    failed = prepare_tree_spans(
        raw_spans, "app_name", "operation_name", "failed"
    ).filter("failed")
    with_ancestry, metrics = materialize_with_metrics(
        resolve_ancestry(failed), cyclic=count_if(isnull("depth"))
    )
    chains = with_ancestry.filter("depth IS NOT NULL").withColumn(
        "visited", col("depth") + 1
    )
    if metrics["cyclic"]:
        cyclic_chains = add_cyclic_walk_lengths(
            with_ancestry.filter("depth IS NULL").select(*failed.columns)
        )
        chains = chains.unionByName(cyclic_chains, allowMissingColumns=True)

    failure_parents = (
        with_ancestry.filter("parent_span_id != span_id")
        .selectExpr("trace_id", "parent_span_id AS span_id")
        .distinct()
    )
    return (
        chains.join(failure_parents, list(SPAN_KEYS), "left_anti")
        .groupBy("app_name", "operation_name")
        .agg(
            count("*").alias("origins"),
            count_distinct("trace_id").alias("traces"),
            count_if("rooted").alias("reached_root"),
            F.max("visited").cast("int").alias("longest_chain"),
        )
    )
