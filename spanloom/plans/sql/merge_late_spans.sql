-- uses: fragments
SELECT window_ms, trace_id, start_ns, end_ms, duration_ns, received, last_seq, counted_by_start AS spans
FROM fragments
WHERE scope = 'all'
