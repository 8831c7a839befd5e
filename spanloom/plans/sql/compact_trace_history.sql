-- uses: current_traces
WITH ordered AS (
    SELECT
        seq, trace_id, start_ns, end_ms, duration_ns, trace_count,
        window_ms - (window_ms % 3600000 + 3600000) % 3600000 AS hour_ms,
        list([s.operation_name, s.hostname, s.app_name] ORDER BY s.start_ns, place) AS pattern,
        string_agg(s.span_id, ',' ORDER BY s.start_ns, place) AS span_ids
    FROM (SELECT *, unnest(span_list) AS s, generate_subscripts(span_list, 1) AS place FROM current_traces)
    GROUP BY ALL
)
SELECT
    min(seq) AS first_seq,
    hour_ms,
    arg_min(trace_id, seq) AS trace_id,
    arg_min(duration_ns, seq) AS duration_ns,
    arg_max(span_ids, seq) AS span_ids,
    count(*) AS records,
    sum(trace_count)::BIGINT AS trace_count,
    min(start_ns) AS start_ns,
    max(end_ms) AS end_ms
FROM ordered
GROUP BY hour_ms, pattern
