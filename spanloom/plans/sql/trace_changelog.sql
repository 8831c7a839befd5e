-- uses: fragment_updates
SELECT seq, window_ms, trace_id, start_ns, end_ms, duration_ns, span_count, counted_by_arrival AS spans
FROM fragment_updates
