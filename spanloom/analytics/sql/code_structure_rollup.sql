-- uses: spans
SELECT
    app_name, array_to_string(segments[:depth], '.') AS path, depth::INT AS depth,
    count(*) AS spans, sum(request_count)::BIGINT AS requests,
    count(DISTINCT operation_name) AS operations, count(DISTINCT trace_id) AS traces
FROM (
    SELECT *, string_split(operation_name, '.') AS segments, generate_subscripts(segments, 1) AS depth
    FROM spans
    WHERE operation_name <> ''
)
GROUP BY ALL
