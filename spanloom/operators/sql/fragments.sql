-- One trace within one window.
-- uses: merged_calls
SELECT
    scope, window_ms, trace_id,
    min(start_ns) AS start_ns,
    max(end_ms) AS end_ms,
    max(end_ms) * 1000000 - min(start_ns) AS duration_ns,
    min(first_seq) AS first_seq,
    max(last_seq) AS last_seq,
    sum(received)::BIGINT AS received,
    count(*)::INT AS span_count,
    list([operation_name, hostname, app_name] ORDER BY first_seq) AS shape,
    string_agg(span_id || ':' || request_count, ',' ORDER BY first_seq) AS counted_by_arrival,
    string_agg(span_id || ':' || request_count, ',' ORDER BY start_ns, first_seq) AS counted_by_start,
    string_agg(
        concat_ws(':', span_id, start_ns, end_ms, request_count), ',' ORDER BY start_ns, first_seq
    ) AS timed_by_start
FROM merged_calls
GROUP BY ALL
