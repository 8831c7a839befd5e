-- uses: current_traces
SELECT
    window_ms, trace_id, span_count, seq, start_ns, end_ms, duration_ns,
    trace_count::BIGINT AS trace_count,
    array_to_string([s.span_id || ':' || s.request_count FOR s IN span_list], ',') AS spans
FROM current_traces
