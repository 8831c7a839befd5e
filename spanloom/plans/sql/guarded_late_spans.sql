-- uses: spans
SELECT seq, trace_id, span_id, hostname, window_ms, stream_ms, stream_ms - window_ms - 6000 AS overdue_ms
FROM (
    SELECT *, max(least(start_ms, append_ms)) OVER earlier AS stream_ms
    FROM spans
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE overdue_ms >= 0
