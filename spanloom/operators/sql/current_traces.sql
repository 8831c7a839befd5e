-- The newest update of every published reduced trace.
-- uses: published_traces
SELECT *, len(span_list)::INT AS span_count
FROM published_traces
WHERE layout = 'nested'
QUALIFY row_number() OVER (
    PARTITION BY window_ms, trace_id, len(span_list) ORDER BY trace_count DESC, seq DESC
) = 1
