"""Queries that run the call tree analyses on a data directory's raw spans with default settings."""

from pyspark.sql import DataFrame, SparkSession

from spanloom.calltrees import clocks, dependencies, structure, timing
from spanloom.sources.logs import read_table
from spanloom.sources.scratch import new_folder


def _read_raw_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_spans")


def broken_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traces with no root, multiple roots or missing parent spans."""
    return structure.find_incomplete_trees(_read_raw_spans(spark, data_dir))


def span_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span's depth and topmost ancestor, flagging orphans and cycles."""
    return structure.compute_tree_positions(_read_raw_spans(spark, data_dir))


def caller_callee_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's ordered caller-to-callee steps with call counts."""
    return structure.extract_trace_steps(_read_raw_spans(spark, data_dir))


def flame_graph_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all call trees into folded stacks with counts and durations."""
    return structure.build_folded_stacks(_read_raw_spans(spark, data_dir))


def error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations where failures originate and how far the failures propagate."""
    return structure.find_failure_origins(_read_raw_spans(spark, data_dir))


def operation_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's total time and self time."""
    return timing.compute_self_times(_read_raw_spans(spark, data_dir))


def critical_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans on each request's critical path."""
    return timing.find_critical_spans(_read_raw_spans(spark, data_dir))


def host_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clock offset for each pair of caller and callee hosts."""
    return clocks.estimate_clock_offsets(_read_raw_spans(spark, data_dir))


def correct_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift span timestamps so that cross-host calls fall within their callers' intervals."""
    return clocks.align_clocks(_read_raw_spans(spark, data_dir))


def app_dependency_links(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the daily dependency links between apps."""
    return dependencies.write_app_links(
        _read_raw_spans(spark, data_dir), output or new_folder(spark)
    )


def class_call_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts and durations between classes, within and across apps."""
    return dependencies.aggregate_class_links(_read_raw_spans(spark, data_dir))


def operation_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's direct and transitive dependents."""
    return dependencies.find_transitive_dependents(_read_raw_spans(spark, data_dir))


def operation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's centrality in the call graph."""
    return dependencies.compute_centrality(_read_raw_spans(spark, data_dir))
