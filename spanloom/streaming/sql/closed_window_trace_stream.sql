-- uses: reduced_traces, accepted_spans
SELECT * EXCLUDE (shape, last_trace_id)
FROM reduced_traces
WHERE window_ms + 6000 <= (SELECT max(start_ms) FROM accepted_spans)
