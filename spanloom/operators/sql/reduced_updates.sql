-- Per accepted span, the group of its window and shape afterwards.
-- uses: fragment_updates
SELECT
    seq, window_ms,
    first(trace_id) OVER so_far AS trace_id,
    min(start_ns) OVER so_far AS start_ns,
    max(end_ms) OVER so_far AS end_ms,
    first(duration_ns) OVER so_far AS duration_ns,
    count(*) OVER so_far AS trace_count,
    counted_by_start AS spans
FROM fragment_updates
WINDOW so_far AS (PARTITION BY window_ms, shape ORDER BY seq)
