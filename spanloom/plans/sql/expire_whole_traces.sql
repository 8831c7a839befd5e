-- uses: spans
SELECT
    seq, append_ms - (append_ms % 3600000 + 3600000) % 3600000 AS hour_ms,
    trace_id, span_id, start_ns, end_ms, duration_ms, operation_name, request_count, hostname, app_name
FROM spans
QUALIFY max(append_time) OVER (PARTITION BY trace_id) >= max(append_time) OVER () - INTERVAL 1 HOUR
