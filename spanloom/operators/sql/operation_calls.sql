-- The edges of the call graph.
-- uses: tree_spans
SELECT p.operation_name AS caller, c.operation_name AS callee, count(*) AS calls
FROM tree_spans c
JOIN tree_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
WHERE p.operation_name NOT IN ('', c.operation_name) AND c.operation_name <> ''
GROUP BY ALL
