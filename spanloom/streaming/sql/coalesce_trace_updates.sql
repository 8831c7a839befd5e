-- uses: fragment_updates
SELECT
    window_ms, trace_id, append_ms // 2000 * 2000 AS commit_ms, seq,
    count(*) OVER same_interval AS updates,
    start_ns, end_ms, counted_by_arrival AS spans
FROM fragment_updates
WINDOW same_interval AS (PARTITION BY window_ms, trace_id, append_ms // 2000)
QUALIFY seq = max(seq) OVER same_interval
