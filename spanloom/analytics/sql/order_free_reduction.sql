-- uses: spans
WITH call_sets AS (
    SELECT window_ms, trace_id, list_sort(list(DISTINCT [operation_name, hostname, app_name])) AS calls
    FROM spans
    GROUP BY ALL
), grouped AS (
    SELECT window_ms, trace_id, min(trace_id) OVER alike AS group_id, count(*) OVER alike AS trace_count
    FROM call_sets
    WINDOW alike AS (PARTITION BY window_ms, calls)
)
SELECT
    window_ms, group_id AS trace_id, operation_name, hostname, app_name, trace_count,
    sum(request_count)::BIGINT AS requests, min(start_ns) AS start_ns, max(end_ms) AS end_ms
FROM spans JOIN grouped USING (window_ms, trace_id)
GROUP BY ALL
