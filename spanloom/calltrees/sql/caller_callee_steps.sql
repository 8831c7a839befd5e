-- uses: timed_tree_spans
SELECT
    c.trace_id,
    row_number() OVER (PARTITION BY c.trace_id ORDER BY min(c.start_ns), min(c.seq))::INT AS step_no,
    p.operation_name AS caller_operation, c.operation_name AS callee_operation,
    count(*) AS calls, min(c.start_ns) AS start_ns, max(c.end_ns) AS end_ns
FROM timed_tree_spans c
JOIN timed_tree_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id AND p.span_id <> c.span_id
GROUP BY c.trace_id, p.operation_name, c.operation_name
