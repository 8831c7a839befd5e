-- uses: spans
WITH sequences AS (
    SELECT trace_id, list(operation_name ORDER BY start_ns, seq) AS names
    FROM (SELECT trace_id, operation_name, min(start_ns) AS start_ns, min(seq) AS seq FROM spans GROUP BY ALL)
    GROUP BY ALL
), steps AS (
    SELECT trace_id, unnest([NULL] || names) AS a, unnest(names || [NULL]) AS b FROM sequences
), chances AS (
    SELECT
        trace_id,
        (count(*) OVER (PARTITION BY a, b) + 1)
            / (count(*) OVER (PARTITION BY a) + (SELECT count(DISTINCT operation_name) + 1 FROM spans)) AS chance
    FROM steps
)
SELECT trace_id, (count(*) - 1)::INT AS operations, avg(-ln(chance)) AS surprise, max(-ln(chance)) AS worst_surprise
FROM chances
GROUP BY ALL
