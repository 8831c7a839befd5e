"""Registry of the library's jobs and queries, keyed by their CLI names."""

import inspect
from collections.abc import Callable

from spanloom.analytics import queries as analytics_queries
from spanloom.calltrees import queries as calltree_queries
from spanloom.models import queries as model_queries
from spanloom.plans import (
    archive,
    incremental,
    reconstruction,
    retention,
    translation,
    viewer,
)
from spanloom.plans import queries as batch_queries
from spanloom.streaming import (
    brokers,
    budgets,
    closed_windows,
    deliveries,
    monitoring,
    reporting,
    sessions,
    silence,
    updates,
)
from spanloom.streaming import queries as live_queries
from spanloom.streaming.translation import translate_live

BATCH_JOBS: dict[str, Callable] = {
    "translate": translation.translate_batch_log,
    "unpack": translation.unpack_batches,
    "audit-batches": translation.audit_batches,
    "validate": translation.validate_raw_spans,
    "translate-raw": translation.translate_decoded_spans,
    "reconcile": translation.reconcile,
    "assemble": reconstruction.assemble_span_log,
    "reconstruct": reconstruction.reduce_span_log,
    "replay-updates": reconstruction.replay_updates,
    "list": reconstruction.list_reduced_traces,
    "late-spans": reconstruction.collect_late_spans,
    "report": reconstruction.report_trace_log,
    "all": reconstruction.backfill,
    "archive-spans": archive.archive_span_log,
    "archive-traces": archive.archive_trace_logs,
    "compact": archive.compact_trace_log,
    "export": archive.export_tables,
    "export-viewer": viewer.export_for_viewer,
    "load-traces": incremental.load_trace_updates,
    "load-spans": incremental.load_spans,
    "store-spans": retention.store_span_log,
    "expire": retention.expire_span_store,
}

LIVE_JOBS: dict[str, Callable] = {
    "translate": translate_live,
    "reconstruct": updates.publish_every_update,
    "reconstruct-per-trigger": updates.publish_per_trigger,
    "reconstruct-per-commit": updates.publish_per_commit,
    "reconstruct-on-close": closed_windows.publish_on_close,
    "reconstruct-on-watermark": closed_windows.publish_on_watermark,
    "report": reporting.report_live,
    "all": reporting.batches_to_report,
    "open-traces": updates.track_open_traces,
    "sessions": sessions.track_sessions,
    "new-shapes": closed_windows.alert_on_new_shapes,
    "dedupe": deliveries.drop_redeliveries,
    "call-links": deliveries.link_calls,
    "metrics": monitoring.track_operation_metrics,
    "processes": monitoring.track_processes,
    "silences": silence.alert_on_silence,
    "error-budgets": budgets.alert_on_burn,
    "from-topic": brokers.land_topic,
    "to-topic": brokers.publish_log,
}

QUERIES: dict[str, Callable] = {
    name: function
    for module in (
        batch_queries,
        live_queries,
        analytics_queries,
        calltree_queries,
        model_queries,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
