-- The records of both trace logs that hold no null, with starts as nanoseconds.
SELECT *, (start_ns - (start_ns % 4000000000 + 4000000000) % 4000000000) // 1000000 AS window_ms
FROM (
    SELECT
        'nested' AS layout,
        * EXCLUDE (start_time, span_list),
        start_time.seconds * 1000000000 + start_time.nano_adjust AS start_ns,
        [
            {
                span_id: s.span_id, trace_id: s.trace_id,
                start_ns: s.start_time.seconds * 1000000000 + s.start_time.nano_adjust,
                end_ms: s.end_ms, duration_ms: s.duration_ms, operation_name: s.operation_name,
                request_count: s.request_count, hostname: s.hostname, app_name: s.app_name
            }
            FOR s IN span_list
        ] AS span_list
    FROM trace_log
    UNION ALL BY NAME
    SELECT 'flat' AS layout, * FROM flat_trace_log
)
WHERE COLUMNS(*) IS NOT NULL AND NOT list_contains(
    [
        s.span_id || s.trace_id || s.start_ns || s.end_ms || s.duration_ms || s.operation_name
            || s.request_count || s.hostname || s.app_name IS NULL
        FOR s IN span_list
    ],
    true
)
