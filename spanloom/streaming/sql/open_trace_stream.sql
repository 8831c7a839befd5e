-- uses: fragments, accepted_spans
SELECT
    window_ms, trace_id, start_ns, end_ms, duration_ns, last_seq, counted_by_arrival AS spans,
    window_ms + 6000 <= (SELECT max(start_ms) FROM accepted_spans) AS closed
FROM fragments
WHERE scope = 'accepted'
