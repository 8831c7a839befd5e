-- uses: spans
WITH gaps AS (
    SELECT *, start_ms - lag(start_ms) OVER (PARTITION BY trace_id ORDER BY start_ms) AS gap_ms FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (gap_ms > 4000) OVER (PARTITION BY trace_id ORDER BY start_ms) AS session_no
    FROM gaps
)
SELECT
    trace_id, min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms, max(end_ms) AS end_ms,
    count(*) AS spans, count(DISTINCT operation_name) AS operations
FROM numbered
GROUP BY trace_id, session_no
