-- uses: tree_spans
SELECT
    epoch_ms(epoch_ms(c.append_time))::DATE AS link_date, p.app_name AS caller_app, c.app_name AS callee_app,
    count(*) AS calls, count(*) FILTER (c.failed) AS failed_calls, count(DISTINCT c.trace_id) AS traces
FROM tree_spans c
JOIN tree_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
WHERE p.app_name NOT IN ('', c.app_name) AND c.app_name <> ''
GROUP BY ALL
