-- uses: tree_spans
SELECT
    c.trace_id,
    count(*) AS spans,
    count(*) FILTER (c.parent_id IS NULL) AS roots,
    count(c.parent_id) FILTER (p.span_id IS NULL) AS orphans,
    count(DISTINCT c.parent_id) FILTER (p.span_id IS NULL) AS missing_parents
FROM tree_spans c
LEFT JOIN tree_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id AND p.span_id <> c.span_id
GROUP BY ALL
HAVING roots <> 1 OR orphans > 0
