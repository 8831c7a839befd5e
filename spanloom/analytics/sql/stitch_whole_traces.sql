-- uses: spans
SELECT
    trace_id,
    min(start_ns) AS start_ns,
    max(end_ms) AS end_ms,
    max(end_ms) * 1000000 - min(start_ns) AS duration_ns,
    count(*) AS spans,
    sum(request_count)::BIGINT AS requests,
    count(DISTINCT operation_name) AS operations,
    count(DISTINCT hostname) AS hosts,
    count(DISTINCT app_name) AS apps,
    count(DISTINCT window_ms) AS windows,
    first(operation_name ORDER BY start_ns, seq) AS entry_operation,
    first(app_name ORDER BY start_ns, seq) AS entry_app
FROM (SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY seq) = 1)
GROUP BY ALL
