"""Span store ingestion and retention. Traces are always deleted in full, never partially."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, unix_micros, when

from spanloom.functions.records import is_complete
from spanloom.functions.time import HOUR_MS
from spanloom.operators.skew import lookup_join
from spanloom.sources import files
from spanloom.sources.logs import compute_range_bounds, read_span_log
from spanloom.sources.scratch import materialize, materialize_with_metrics
from spanloom.sources.sinks import write_tables
from spanloom.sources.span_store import HourFolder, SpanStore

SPAN_STORE = "span_store"
EXPIRY_REPORT = "expiry_report"
SUPERSEDED_FOLDERS = "superseded_folders"

SMALL_FILE_BYTES = 2**24

_US_PER_MS = 1_000


def append_log(store: SpanStore, log_df: DataFrame, loads: int = 1) -> None:
    """Append complete records above the store's high-water mark, in ``loads`` ranges of ``seq``."""
    records = log_df.filter(is_complete(log_df))
    high_water_mark = store.position()
    pending_df = (
        records
        if high_water_mark is None
        else records.filter(col("seq") > high_water_mark)
    )
    for end_seq in compute_range_bounds(pending_df, col("seq"), loads):
        store.append(pending_df.filter(col("seq") <= end_seq), end_seq)
        pending_df = records.filter(col("seq") > end_seq)


def _find_unexpired_traces(
    store: SpanStore, folders: Sequence[HourFolder], retention_ms: int
) -> DataFrame:
    """Return trace IDs with a record in the retention period, scanning only recent partitions."""
    append_us = unix_micros("append_time")
    last_hour_ms = max((folder.hour_ms for folder in folders), default=0)
    last_hour_df = store.read(
        folder for folder in folders if folder.hour_ms == last_hour_ms
    )
    cutoff_us = (
        last_hour_df.agg(F.max(append_us)).first()[0] or 0
    ) - retention_ms * _US_PER_MS
    recent_folders = [
        folder
        for folder in folders
        if (folder.hour_ms + HOUR_MS) * _US_PER_MS > cutoff_us
    ]
    return (
        store.read(recent_folders)
        .filter(append_us >= cutoff_us)
        .select("trace_id")
        .distinct()
    )


def _find_hours_to_compact(
    store: SpanStore, folders: Sequence[HourFolder], small_file_bytes: int
) -> set[int]:
    """Return the hourly partitions where appends have left too many files for the data size."""
    paths_by_hour = defaultdict(list)
    for folder in folders:
        paths_by_hour[folder.hour_ms].append(store.path_of(folder))

    def needs_compaction(paths: list[str]) -> bool:
        file_counts, sizes = zip(
            *(files.usage(store.spark, path) for path in paths), strict=True
        )
        return sum(file_counts) > math.ceil(sum(sizes) / small_file_bytes)

    appended_hours = {folder.hour_ms for folder in folders if not folder.revision}
    return {
        hour_ms
        for hour_ms in appended_hours
        if needs_compaction(paths_by_hour[hour_ms])
    }


def expire_traces(
    store: SpanStore,
    retention_ms: int = HOUR_MS,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Delete traces whose records all arrived over ``retention_ms`` before the store's latest one.

    Other traces keep all their records, regardless of age. Only hourly partitions with deletions
    or small files to compact are rewritten. Returns one row per ``hour_ms`` with the ``deleted``
    and ``kept`` record counts and a ``rewritten`` flag.
    """
    if retention_ms < 0 or small_file_bytes < 1:
        raise ValueError(
            "retention_ms must not be negative, and small_file_bytes must be positive"
        )
    folders = store.current()
    unexpired_df = materialize(_find_unexpired_traces(store, folders, retention_ms))
    counts = store.read(folders).groupBy("hour_ms", "trace_id").count()
    report, metrics = materialize_with_metrics(
        counts.join(unexpired_df.withColumn("lives", lit(True)), "trace_id", "left")
        .groupBy("hour_ms")
        .agg(
            expr("sum(if(lives, 0, count)) AS deleted"),
            expr("sum(if(lives, count, 0)) AS kept"),
        ),
        thinned=collect_list(when(col("deleted") > 0, col("hour_ms"))),
    )
    hours_to_purge = set(metrics["thinned"])
    hours_to_compact = (
        _find_hours_to_compact(store, folders, small_file_bytes) - hours_to_purge
    )
    if hours_to_rewrite := hours_to_purge | hours_to_compact:
        unfiltered_df = store.read(
            folder for folder in folders if folder.hour_ms in hours_to_purge
        )
        compaction_df = store.read(
            folder for folder in folders if folder.hour_ms in hours_to_compact
        )
        retained_df = lookup_join(
            unfiltered_df,
            unexpired_df,
            ["trace_id"],
            "left_semi",
            spread_by=["seq", "span_index"],
        )
        store.replace(
            hours_to_rewrite, retained_df.unionByName(compaction_df), folders[-1]
        )
    return report.withColumn("rewritten", col("hour_ms").isin(sorted(hours_to_rewrite)))


def store_span_log(
    spark: SparkSession, source: str, output: str, *, loads: int = 1
) -> DataFrame:
    """Append a span log's new, complete records to ``span_store``, partitioned by arrival hour."""
    store = SpanStore(spark, f"{output}/{SPAN_STORE}")
    append_log(store, read_span_log(spark, source), loads)
    return store.read()


def expire_span_store(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    retention_ms: int = HOUR_MS,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Delete expired traces in full from an existing span store and compact its small files.

    Writes deleted and retained record counts per hour to ``expiry_report``. Replaced files from
    earlier runs leave the store but remain on disk; ``superseded_folders`` lists them for cleanup.
    """
    if not files.exists(spark, source):
        raise FileNotFoundError(f"there is no span store at {source}")
    store = SpanStore(spark, source)
    report = expire_traces(store, retention_ms, small_file_bytes)
    paths = [(store.path_of(folder),) for folder in store.superseded()]
    superseded_df = spark.createDataFrame(paths, "value string").coalesce(1)
    return write_tables(
        {EXPIRY_REPORT: report, SUPERSEDED_FOLDERS: superseded_df}, output
    )[EXPIRY_REPORT]
