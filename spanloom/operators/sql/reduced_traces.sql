-- The fragments of one window and shape.
-- uses: fragments
SELECT
    window_ms, shape,
    arg_min(trace_id, last_seq) AS trace_id,
    arg_max(trace_id, last_seq) AS last_trace_id,
    min(start_ns) AS start_ns,
    max(end_ms) AS end_ms,
    arg_min(duration_ns, last_seq) AS duration_ns,
    count(*) AS trace_count,
    arg_max(timed_by_start, last_seq) AS spans
FROM fragments
WHERE scope = 'accepted'
GROUP BY ALL
