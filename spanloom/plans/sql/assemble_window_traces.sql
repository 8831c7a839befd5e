-- uses: fragments
SELECT
    window_ms, trace_id, start_ns, end_ms, duration_ns,
    1 AS overall_request_count, 1 AS trace_count, span_count, timed_by_start AS spans
FROM fragments
WHERE scope = 'all'
