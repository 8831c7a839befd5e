-- uses: reduced_traces, accepted_spans
SELECT window_ms, trace_id, trace_count, len(shape)::INT AS span_count
FROM reduced_traces
WHERE window_ms + 6000 <= (SELECT max(start_ms) FROM accepted_spans)
QUALIFY row_number() OVER (PARTITION BY shape ORDER BY window_ms) = 1
