"""Helpers for using raw spans as call tree nodes. A parent is another span in the same trace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from spanloom.functions import attributes
from spanloom.functions.time import epoch_ns
from spanloom.operators.repeats import SPAN_KEYS, deduplicate_deliveries
from spanloom.operators.skew import lookup_join
from spanloom.sources.sizes import materialize_if_large

SIBLING_KEYS = ("trace_id", "parent_span_id")
TIME_COLUMNS = ("start_ns", "end_ns")


def prepare_tree_spans(raw_spans: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate spans by first delivery and select their IDs, ``seq``, parent ID and ``fields``.

    Spans without IDs are dropped, and ``parent_span_id`` is null for roots. If ``fields`` includes
    a time column, deliveries missing either timestamp are dropped before deduplication.
    """
    normalized = raw_spans.filter(attributes.has_ids()).select(
        *SPAN_KEYS,
        "seq",
        "append_time",
        expr("if(length(parent_span_id) > 0, parent_span_id, NULL) AS parent_span_id"),
        epoch_ns("start_time.seconds", "start_time.nanos").alias("start_ns"),
        epoch_ns("end_time.seconds", "end_time.nanos").alias("end_ns"),
        expr("coalesce(status_code, 0) != 0 AS failed"),
        attributes.attribute_or_empty(attributes.OPERATION).alias("operation_name"),
        attributes.attribute_or_empty(attributes.APP).alias("app_name"),
        attributes.reported_host().alias("hostname"),
    )
    if set(TIME_COLUMNS) & set(fields):
        normalized = normalized.dropna(subset=TIME_COLUMNS)
    projected = normalized.select(*SPAN_KEYS, "seq", "parent_span_id", *fields)
    return materialize_if_large(deduplicate_deliveries(projected).drop("deliveries"))


def is_root() -> Column:
    """Return a predicate that is true for spans with no parent ID."""
    return col("parent_span_id").isNull()


def with_parent(spans: DataFrame, *fields: str) -> DataFrame:
    """Add a ``parent`` struct of the parent span's ``fields``, or null if it is not in ``spans``."""
    parents = spans.select(
        "trace_id",
        col("span_id").alias("parent_span_id"),
        struct(*fields).alias("parent"),
    )
    return lookup_join(spans, parents, SIBLING_KEYS, "left").withColumn(
        "parent", expr("if(parent_span_id != span_id, parent, NULL)")
    )


def get_child_spans(spans: DataFrame, *fields: str) -> DataFrame:
    """Apply :func:`with_parent` and keep only spans with a non-null ``parent``."""
    return with_parent(spans, *fields).filter("parent IS NOT NULL")
