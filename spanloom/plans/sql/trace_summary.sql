-- uses: published_traces
SELECT seq, window_ms, trace_id, len(span_list)::INT AS span_count, trace_count::BIGINT AS trace_count
FROM published_traces
WHERE layout = 'nested'
