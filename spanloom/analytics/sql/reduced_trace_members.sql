-- uses: fragments, reduced_traces
SELECT f.window_ms, f.trace_id, r.trace_id AS representative_id, r.trace_count
FROM fragments f
JOIN reduced_traces r ON r.window_ms = f.window_ms AND r.shape = f.shape
WHERE f.scope = 'accepted'
