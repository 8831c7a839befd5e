-- The spans of one operation in one fragment, once over all spans and once over the accepted ones.
-- uses: clocked_spans, accepted_spans
SELECT
    scope, window_ms, trace_id, operation_name,
    arg_min(span_id, seq) AS span_id,
    min(start_ns) AS start_ns,
    min(start_ms) AS start_ms,
    max(end_ms) AS end_ms,
    arg_min(duration_ms, seq) AS duration_ms,
    arg_min(request_count, seq) + count(*) - 1 AS request_count,
    arg_min(hostname, seq) AS hostname,
    arg_min(app_name, seq) AS app_name,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    count(*) AS received
FROM (SELECT 'all' AS scope, * FROM clocked_spans UNION ALL SELECT 'accepted', * FROM accepted_spans)
GROUP BY ALL
