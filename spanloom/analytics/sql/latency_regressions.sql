-- uses: sound_spans
WITH hourly AS (
    SELECT
        app_name, operation_name, start_ms // 3600000 * 3600000 AS hour_ms, count(*) AS spans,
        list_sort(list(duration_ms))[(count(*) + 1) // 2] AS median_ms
    FROM sound_spans
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    h.*, p.spans AS previous_spans, p.median_ms AS previous_median_ms,
    h.median_ms >= 2 * p.median_ms AND h.median_ms >= p.median_ms + 2 AS regressed
FROM hourly h JOIN hourly p USING (app_name, operation_name)
WHERE p.hour_ms = h.hour_ms - 3600000
