-- uses: tree_spans
WITH RECURSIVE placed AS (
    SELECT trace_id, span_id, if(parent_id IS NULL, 'rooted', 'orphaned') AS status, span_id AS top_span_id, 0 AS depth
    FROM tree_spans c
    ANTI JOIN tree_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id AND p.span_id <> c.span_id
    UNION ALL
    SELECT c.trace_id, c.span_id, p.status, p.top_span_id, p.depth + 1
    FROM placed p
    JOIN tree_spans c ON p.trace_id = c.trace_id AND p.span_id = c.parent_id AND p.span_id <> c.span_id
)
SELECT trace_id, span_id, coalesce(status, 'cyclic') AS status, top_span_id, depth
FROM tree_spans LEFT JOIN placed USING (trace_id, span_id)
