"""Archive and export jobs for spans and traces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spanloom.functions.records import is_complete, union_all
from spanloom.operators.published import compact_by_hour
from spanloom.operators.running import RunningAggregate, with_running_aggregates
from spanloom.plans.reconstruction import QUARANTINED_SPANS, TRACES
from spanloom.plans.translation import RAW_SPANS, SPANS
from spanloom.settings import Windowing
from spanloom.sources import avro, files, schemas
from spanloom.sources.layouts import (
    arrival_order,
    nested_trace_records,
    with_default_span_index,
)
from spanloom.sources.logs import read_log, read_span_log, read_trace_log, table_path
from spanloom.sources.sinks import replace_partitions, run_concurrently, write_table

SPAN_ARCHIVE = "span_archive"
TRACE_ARCHIVE = "trace_archive"
HOURLY_TRACES = "hourly_traces"

_EXPORT_TABLE_NAMES = {RAW_SPANS: "raw_spans", SPANS: "span_log", TRACES: "trace_log"}


def archive_span_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Archive a span log as Avro, partitioned by event date and hour, and read it back."""
    records = read_span_log(spark, source)
    is_complete_record = is_complete(records)
    incomplete_records = records.filter(~is_complete_record).withColumn(
        "reason", lit("incomplete")
    )
    run_concurrently(
        spark,
        [
            lambda: avro.write_span_archive(
                records.filter(is_complete_record), f"{output}/{SPAN_ARCHIVE}"
            ),
            lambda: write_table(incomplete_records, f"{output}/{QUARANTINED_SPANS}"),
        ],
    )
    return avro.read_span_archive(spark, f"{output}/{SPAN_ARCHIVE}")


def archive_trace_logs(
    spark: SparkSession, sources: Sequence[str], output: str
) -> DataFrame:
    """Union trace logs of either layout into one nested Avro archive, and read it back."""
    records = union_all(
        nested_trace_records(read_trace_log(spark, path)) for path in sources
    )
    avro.write_trace_archive(records, f"{output}/{TRACE_ARCHIVE}")
    return avro.read_trace_archive(spark, f"{output}/{TRACE_ARCHIVE}")


def compact_trace_log(
    spark: SparkSession, source: str, output: str, *, windowing: Windowing = Windowing()
) -> DataFrame:
    """Compact a trace log to one trace per hour and call pattern, overwriting affected partitions."""
    compacted = compact_by_hour(read_trace_log(spark, source), windowing)
    return replace_partitions(compacted, f"{output}/{HOURLY_TRACES}", ["hour_ms"])


def _renumber_records(records: DataFrame) -> DataFrame:
    """Replace ``seq`` with a one-based row number in arrival order."""
    with_arrival = records.withColumns(
        {"log": lit(0), "arrival": arrival_order(records)}
    )
    numbered = with_running_aggregates(
        with_arrival, ["log"], "arrival", seq=RunningAggregate("sum", lit(1))
    )
    return numbered.select(*(name for name in records.columns if name != "span_index"))


def export_tables(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Export the batch or streaming logs under ``source`` to a data directory for queries.

    Spans from one collector batch share a ``seq``, so records are renumbered to make it unique.
    """
    exported = {}
    for log_name, table_name in _EXPORT_TABLE_NAMES.items():
        if files.exists(spark, f"{source}/{log_name}"):
            schema = schemas.with_span_index(schemas.TABLES[table_name])
            records = with_default_span_index(
                read_log(spark, f"{source}/{log_name}", schema)
            )
            exported[table_name] = write_table(
                _renumber_records(records), table_path(output, table_name)
            )
    if not exported:
        raise FileNotFoundError(
            f"{source} holds none of the logs {', '.join(_EXPORT_TABLE_NAMES)}"
        )
    return exported
