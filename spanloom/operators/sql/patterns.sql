-- The distinct sets of operations of whole traces.
-- uses: spans
SELECT names, min(trace_id) AS pattern_id, count(*) AS traces
FROM (SELECT trace_id, list_sort(list(DISTINCT operation_name)) AS names FROM spans GROUP BY ALL)
GROUP BY ALL
