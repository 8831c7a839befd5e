-- uses: tree_spans
WITH RECURSIVE failures AS (
    SELECT * FROM tree_spans WHERE failed
), chains AS (
    SELECT seq AS origin, app_name, operation_name, trace_id, span_id, parent_id
    FROM failures p
    ANTI JOIN failures c ON p.trace_id = c.trace_id AND p.span_id = c.parent_id AND p.span_id <> c.span_id
    UNION
    SELECT c.origin, c.app_name, c.operation_name, p.trace_id, p.span_id, p.parent_id
    FROM chains c JOIN failures p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
)
SELECT
    app_name, operation_name, count(*) AS origins, count(DISTINCT trace_id) AS traces,
    count(*) FILTER (has_root) AS reached_root, max(length)::INT AS longest_chain
FROM (
    SELECT origin, app_name, operation_name, trace_id, count(*) AS length, bool_or(parent_id IS NULL) AS has_root
    FROM chains
    GROUP BY ALL
)
GROUP BY ALL
