-- uses: spans
SELECT dimension, source_name, count(*) AS spans, (SELECT count(*) FROM spans) AS total_spans
FROM (
    SELECT
        unnest(['trace_id', 'operation_name', 'hostname']) AS dimension,
        unnest([trace_id, operation_name, hostname]) AS source_name
    FROM spans
)
GROUP BY dimension, source_name
HAVING count(*) * 200 >= (SELECT count(*) FROM spans)
