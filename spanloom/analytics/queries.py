"""Entry points that run each report against the tables in a data directory.

Reports that persist tables write them under ``output``, or to a scratch directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from spanloom.analytics import (
    latency,
    load,
    losses,
    patterns,
    quality,
    requests,
    shapes,
    similarity,
)
from spanloom.sources.logs import read_spans, read_table
from spanloom.sources.scratch import new_folder


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attribute keys sent by each app's agents."""
    return quality.profile_attributes(read_table(spark, data_dir, "raw_spans"))


def delivery_quality_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and duplicate deliveries per host."""
    return quality.compute_delivery_metrics(read_spans(spark, data_dir))


def audit_trace_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the published trace records."""
    return quality.audit_traces(read_table(spark, data_dir, "trace_log"))


def shape_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct trace shape with its frequency and time range."""
    return shapes.build_shape_catalog(read_spans(spark, data_dir))


def top_shapes_per_minute(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the most frequent trace shapes per minute."""
    return shapes.rank_shapes_per_minute(read_spans(spark, data_dir), places)


def order_free_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce traces by call set, ignoring arrival order and preserving true request counts."""
    return shapes.reduce_by_call_set(read_spans(spark, data_dir))


def reduction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many spans each reconstruction stage drops or merges, per window."""
    return losses.compute_funnel(read_spans(spark, data_dir))


def window_grace_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped spans and split traces for twelve window size and grace period combinations."""
    return losses.sweep_window_settings(read_spans(spark, data_dir))


def trace_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the streaming job's trace counts, which count every update, with the true counts."""
    return losses.compute_count_inflation(read_spans(spark, data_dir))


def reduced_trace_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each trace to the reduced trace that represents it in each window."""
    return losses.map_fragments_to_reduced_traces(read_spans(spark, data_dir))


def request_count_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operation's true request count with the count implied by reduced traces."""
    return losses.compare_request_counts(read_spans(spark, data_dir))


def cross_host_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that merging attributes to the wrong host or app."""
    return losses.find_misattributed_calls(read_spans(spark, data_dir))


def window_closing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts whose timestamps closed windows before all spans had arrived."""
    return losses.count_late_spans_by_closing_host(read_spans(spark, data_dir))


def stitch_whole_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble complete traces across window boundaries."""
    return requests.stitch_traces(read_spans(spark, data_dir))


def slowest_traces(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the slowest traces per entry operation."""
    return requests.find_slowest_per_entry_operation(
        read_spans(spark, data_dir), places
    )


def search_traces(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "store.",
    min_duration_ms: int = 50,
    min_apps: int = 2,
) -> DataFrame:
    """Return all spans of cross-app traces that have a slow call whose name contains ``text``."""
    return requests.search(read_spans(spark, data_dir), text, min_duration_ms, min_apps)


def repeated_call_hotspots(
    spark: SparkSession, data_dir: str, *, min_calls: int = 10
) -> DataFrame:
    """Find operations called repeatedly within a single trace."""
    return requests.find_repeated_calls(read_spans(spark, data_dir), min_calls)


def sample_whole_traces(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 10,
    slow_ms: int = 1_000,
    output: str | None = None,
) -> DataFrame:
    """Sample complete traces, keeping all slow traces and a fraction of the rest."""
    spans = read_spans(spark, data_dir)
    return requests.write_trace_sample(
        spans, output or new_folder(spark), one_in, slow_ms
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per operation."""
    return latency.compute_latency_percentiles(read_spans(spark, data_dir))


def latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operation's hourly median latency with the previous hour's."""
    return latency.detect_regressions(read_spans(spark, data_dir))


def code_structure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each app's load by package, class and method."""
    return load.aggregate_code_hierarchy(read_spans(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls per host and minute."""
    return load.compute_peak_concurrency(read_spans(spark, data_dir))


def distinct_trace_rollup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate each app's distinct traces per minute, hour and day from persisted sketches."""
    sketches = load.write_trace_sketches(
        read_spans(spark, data_dir), output or new_folder(spark)
    )
    return load.roll_up_sketches(sketches)


def heavy_span_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traces, operations and hosts that account for at least 0.5% of all spans."""
    return load.find_heavy_hitters(read_spans(spark, data_dir))


def frequent_operation_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of operations that occur in at least 1% of all traces."""
    return patterns.find_frequent_itemsets(read_spans(spark, data_dir))


def pattern_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster call patterns by linking those that differ by one optional or missing call."""
    return patterns.cluster_patterns(read_spans(spark, data_dir))


def similar_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rare call patterns to a more frequent near-duplicate."""
    return similarity.find_similar_patterns(read_spans(spark, data_dir))
