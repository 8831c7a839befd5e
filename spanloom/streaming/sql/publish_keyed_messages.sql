-- uses: spans, published_traces
SELECT
    'traces' AS topic, seq, trace_id AS message_key, trace_id, start_ns, end_ms,
    duration_ns AS duration, overall_request_count, trace_count,
    coalesce(list_aggregate(
        [
            concat_ws(':', s.span_id, s.trace_id, s.start_ns, s.end_ms, s.duration_ms,
                s.operation_name, s.request_count, s.hostname, s.app_name)
            FOR s IN span_list
        ],
        'string_agg', chr(10)
    ), '') AS spans
FROM published_traces
WHERE layout = 'nested'
UNION ALL
SELECT
    'spans', seq, trace_id, trace_id, start_ns, end_ms, duration_ms, NULL, NULL,
    concat_ws(':', span_id, trace_id, start_ns, end_ms, duration_ms, operation_name, request_count,
        hostname, app_name)
FROM spans
