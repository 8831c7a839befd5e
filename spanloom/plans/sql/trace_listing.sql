-- uses: reduced_traces, merged_calls
SELECT window_ms, trace_id, 0 AS line_no, 'Trace with id ' || trace_id AS line FROM reduced_traces
UNION ALL
SELECT
    r.window_ms,
    r.trace_id,
    row_number() OVER (PARTITION BY r.window_ms, r.trace_id ORDER BY c.first_seq)::INT,
    format('{} : {} für {} mit Anzahl {}', c.start_ms, c.end_ms, c.operation_name, c.request_count)
FROM reduced_traces r
JOIN merged_calls c ON c.scope = 'accepted' AND c.window_ms = r.window_ms AND c.trace_id = r.last_trace_id
