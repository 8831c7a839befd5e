-- uses: spans
SELECT seq, trace_id, span_id, start_ns, end_ms, duration_ms, operation_name, request_count, hostname, app_name
FROM spans
QUALIFY coalesce(
    append_ms - lag(append_ms) OVER (PARTITION BY trace_id, span_id ORDER BY append_ms, seq) > 60000, true
)
