-- Per accepted span, its fragment rebuilt from the spans up to it.
-- uses: accepted_spans
SELECT
    seq, append_ms, window_ms, trace_id,
    min(start_ns) AS start_ns,
    max(end_ms) AS end_ms,
    max(end_ms) * 1000000 - min(start_ns) AS duration_ns,
    count(*)::INT AS span_count,
    list(names ORDER BY first_seq) AS shape,
    string_agg(counted, ',' ORDER BY first_seq) AS counted_by_arrival,
    string_agg(counted, ',' ORDER BY start_ns, first_seq) AS counted_by_start
FROM (
    SELECT
        u.seq, u.append_ms, u.window_ms, u.trace_id, s.operation_name,
        min(s.seq) AS first_seq,
        min(s.start_ns) AS start_ns,
        max(s.end_ms) AS end_ms,
        arg_min([s.operation_name, s.hostname, s.app_name], s.seq) AS names,
        arg_min(s.span_id, s.seq) || ':' || (arg_min(s.request_count, s.seq) + count(*) - 1) AS counted
    FROM accepted_spans u
    JOIN accepted_spans s ON s.window_ms = u.window_ms AND s.trace_id = u.trace_id AND s.seq <= u.seq
    GROUP BY ALL
)
GROUP BY ALL
