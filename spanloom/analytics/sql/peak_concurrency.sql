-- uses: spans
WITH calls AS (
    SELECT *
    FROM (SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY seq) = 1)
    WHERE start_ms > 0 AND start_ms < end_ms
), counted AS (
    SELECT *, sum(change) OVER (PARTITION BY hostname ORDER BY at_ms) AS running
    FROM (
        SELECT hostname, start_ms AS at_ms, 1 AS change FROM calls
        UNION ALL SELECT hostname, end_ms, -1 FROM calls
    )
)
SELECT
    hostname, at_ms // 60000 * 60000 AS minute_ms, count(*) AS started, max(running)::BIGINT AS peak,
    first(at_ms ORDER BY running DESC, at_ms) AS peak_ms
FROM counted
WHERE change = 1
GROUP BY ALL
