-- uses: reduced_traces
SELECT * EXCLUDE (shape, last_trace_id) FROM reduced_traces
