"""Data quality reports for spans sent by agents and traces published by reconstruction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from spanloom.functions.attributes import APP, attribute_or_empty
from spanloom.functions.records import is_complete
from spanloom.functions.shapes import digest
from spanloom.functions.time import extent_ns, join_ns
from spanloom.operators.quantiles import MEDIAN, exact_percentiles
from spanloom.operators.repeats import (
    SPAN_KEYS,
    deduplicate_deliveries,
    mark_duplicates,
)
from spanloom.operators.skew import lookup_join
from spanloom.sources import schemas
from spanloom.sources.sizes import materialize_if_large


def profile_attributes(raw_spans: DataFrame) -> DataFrame:
    """Profile span coverage, cardinality and maximum value length per app and attribute key."""
    spans = raw_spans.select(attribute_or_empty(APP).alias("app_name"), "attributes")
    attribute_stats = (
        spans.select("app_name", explode("attributes").alias("attribute_key", "value"))
        .groupBy("app_name", "attribute_key")
        .agg(
            count("*").alias("spans"),
            count_if(isnull("value")).alias("not_text"),
            count_distinct("value").alias("distinct_values"),
            F.max(octet_length("value")).cast("long").alias("max_bytes"),
        )
    )
    return attribute_stats.join(
        spans.groupBy("app_name").count(), "app_name"
    ).selectExpr(
        "app_name",
        "attribute_key",
        "spans",
        "spans / count AS coverage",
        "not_text",
        "distinct_values",
        "max_bytes",
    )


def compute_delivery_metrics(spans: DataFrame) -> DataFrame:
    """Compute duplicate counts and ingestion lag (span end to first delivery) per host."""
    content_cols = [
        name for name in spans.columns if name not in (*SPAN_KEYS, "seq", "append_time")
    ]
    spans_with_content = spans.withColumn("content", struct(*content_cols))
    first_deliveries = (
        deduplicate_deliveries(spans_with_content.select(*SPAN_KEYS, "seq", "content"))
        .filter("deliveries > 1")
        .selectExpr(*SPAN_KEYS, "seq AS first_seq", "content AS first_content")
    )
    is_duplicate = expr("coalesce(seq > first_seq, false)")
    lag_ms = when(
        ~is_duplicate & (col("end_ms") > 0), expr("unix_millis(append_time) - end_ms")
    )
    lag_histogram = materialize_if_large(
        lookup_join(
            spans_with_content,
            materialize_if_large(first_deliveries),
            SPAN_KEYS,
            "left",
        )
        .withColumn("lag_ms", lag_ms)
        .groupBy("hostname", zeroifnull("lag_ms").alias("lag"))
        .agg(
            count("lag_ms").alias("weight"),
            count("*").alias("deliveries"),
            count_if(is_duplicate).alias("repeats"),
            expr("count_if(content != first_content) AS changed_repeats"),
        )
    )
    count_cols = ("deliveries", "repeats", "changed_repeats")
    return exact_percentiles(
        lag_histogram,
        ["hostname"],
        "lag",
        *(F.sum(name).alias(name) for name in count_cols),
        median_lag_ms=MEDIAN,
        p99_lag_ms=99,
        max_lag_ms=100,
    ).drop("weight")


def audit_traces(records: DataFrame) -> DataFrame:
    """Run data quality checks on nested traces, returning one row per record and ``finding``."""
    start_times = transform("span_list", lambda span: join_ns(span["start_time"]))
    checks = {
        "empty": size("span_list") == 0,
        "unsorted": start_times != sort_array(start_times),
        "foreign_spans": exists(
            "span_list", lambda span: span["trace_id"] != col("trace_id")
        ),
        "stale_duration": col("duration_ns")
        != extent_ns(join_ns("start_time"), "end_ms"),
        "negative_duration": col("duration_ns") < 0,
    }
    findings = array(*(when(condition, name) for name, condition in checks.items()))
    content_cols = [
        name
        for name in schemas.TRACE_LOG.names
        if name not in schemas.LOG_POSITION.names
    ]
    complete = col("complete")
    audited = materialize_if_large(
        records.withColumn("complete", is_complete(records)).select(
            "seq",
            "trace_id",
            when(complete, findings).otherwise(lit(["incomplete"])).alias("findings"),
            when(complete, digest(to_json(struct(*content_cols)))).alias("content"),
        )
    )
    all_findings_sql = (
        "array_compact(array_append(findings, if(repeat_of IS NULL, NULL, 'repeat')))"
    )
    return mark_duplicates(audited, ["content"]).selectExpr(
        "seq", f"explode({all_findings_sql}) AS finding", "trace_id"
    )
