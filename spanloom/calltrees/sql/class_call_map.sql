-- uses: timed_tree_spans
SELECT
    p.app_name AS caller_app,
    array_to_string(string_split(p.operation_name, '.')[:-2], '.') AS caller_class,
    c.app_name AS callee_app,
    array_to_string(string_split(c.operation_name, '.')[:-2], '.') AS callee_class,
    count(*) AS calls,
    count(*) FILTER (c.failed) AS failed_calls,
    count(DISTINCT c.trace_id) AS traces,
    sum(greatest(c.end_ns - c.start_ns, 0))::BIGINT AS total_ns
FROM timed_tree_spans c
JOIN timed_tree_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
WHERE caller_class <> '' AND callee_class <> ''
    AND (caller_class <> callee_class OR caller_app <> callee_app)
GROUP BY ALL
