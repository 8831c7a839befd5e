-- uses: spans
SELECT
    app_name, hostname, append_ms AS from_ms,
    lead(append_ms) OVER (PARTITION BY app_name, hostname ORDER BY append_ms) AS until_ms
FROM spans
QUALIFY coalesce(until_ms, max(append_ms) OVER ()) - from_ms > 60000
