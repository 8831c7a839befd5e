"""The streaming report job and the end-to-end translate, reconstruct and report pipeline."""

from pyspark.sql import DataFrame, SparkSession

from spanloom.functions.records import union_all
from spanloom.operators import report
from spanloom.plans.reconstruction import REPORT, TRACES
from spanloom.plans.translation import SPANS
from spanloom.plans.views import record_window
from spanloom.settings import AttributeKeys, Windowing
from spanloom.sources import schemas
from spanloom.sources.layouts import nested_trace_records, trace_layout
from spanloom.sources.logs import open_log, stream_log
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.microbatch import MicroBatch, foreach_batch
from spanloom.streaming.translation import translate_live
from spanloom.streaming.updates import publish_every_update

SUMMARIES = "summaries"
REPORT_LINES = "report_lines"

_RECORD_KEY = ("layout", "seq", "span_index")
_RECORD_COLUMNS = "layout string, seq bigint, span_index int"
SUMMARY_COLUMNS = f"{_RECORD_COLUMNS}, window_ms bigint, trace_id string, span_count int, trace_count bigint"
REPORT_LINE_COLUMNS = f"{_RECORD_COLUMNS}, line_no int, line string"


def _stream_trace_log(spark: SparkSession, log: str | DataFrame) -> DataFrame:
    """Stream a trace log. A path uses the merged schema, as it may have no files to infer from."""
    layout = None if isinstance(log, str) else trace_layout(log.schema)
    schema = schemas.TRACE_LAYOUTS.get(layout, schemas.MERGED_TRACE_LOG)
    return stream_log(spark, log, schemas.with_span_index(schema))


def report_live(
    spark: SparkSession,
    source: str | DataFrame | None,
    sink: str,
    checkpoint: str,
    *,
    flat_source: str | DataFrame | None = None,
    windowing: Windowing = Windowing(),
    index_lines: bool = False,
) -> LiveJob:
    """For each published trace, append its text to ``report`` and a row to ``summaries``.

    ``source`` is a trace log in either layout and ``flat_source`` is an additional one; either may
    be None. Names may contain newlines, so the text cannot be split back into report lines. Set
    ``index_lines`` to also write the numbered lines to ``report_lines``.
    """
    logs = [log for log in (source, flat_source) if log is not None]
    records = union_all(
        nested_trace_records(_stream_trace_log(spark, log)) for log in logs
    )

    def process_batch(batch: MicroBatch) -> None:
        lines = report.report_lines()
        batch.append(REPORT, report.as_text(batch.rows, lines))
        batch.append(
            SUMMARIES,
            report.summarize(batch.rows, *_RECORD_KEY, record_window(windowing)),
        )
        if index_lines:
            batch.append(
                REPORT_LINES, report.as_numbered_lines(batch.rows, lines, *_RECORD_KEY)
            )

    return foreach_batch(records, sink, checkpoint, process_batch, in_steps=True)


def live_stages(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    keys: AttributeKeys = AttributeKeys(),
    windowing: Windowing = Windowing(),
) -> dict[str, LiveJob]:
    """Return the collector-to-report stages by name. Each can run and resume independently."""
    spans = open_log(spark, f"{sink}/{SPANS}")
    updates = open_log(spark, f"{sink}/{TRACES}")
    updates = stream_log(spark, updates, schemas.with_span_index(schemas.TRACE_LOG))
    return {
        "translate": translate_live(
            spark, source, sink, f"{checkpoint}/translate", keys=keys
        ),
        "reconstruct": publish_every_update(
            spark, spans, sink, f"{checkpoint}/reconstruct", windowing=windowing
        ),
        "report": report_live(
            spark, updates, sink, f"{checkpoint}/report", windowing=windowing
        ),
    }


def batches_to_report(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    keys: AttributeKeys = AttributeKeys(),
    windowing: Windowing = Windowing(),
) -> LiveJob:
    """Translate, reconstruct and report as one job, chaining the stages through stored logs."""
    stages = live_stages(
        spark, source, sink, checkpoint, keys=keys, windowing=windowing
    )
    return stages["translate"].then(stages["reconstruct"]).then(stages["report"])
