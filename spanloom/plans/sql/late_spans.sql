-- uses: clocked_spans
SELECT seq, trace_id, span_id, hostname, window_ms, stream_ms, stream_ms - window_ms - 6000 AS overdue_ms
FROM clocked_spans
WHERE is_late
