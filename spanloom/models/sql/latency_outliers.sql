-- uses: sound_spans
WITH medians AS (
    SELECT
        app_name, operation_name, (count(*) + 1) // 2 AS middle, list_sort(list(duration_ms)) AS durations
    FROM sound_spans
    GROUP BY ALL
    HAVING count(*) >= 10
), baselines AS (
    SELECT
        app_name, operation_name, durations[middle] AS median_ms,
        greatest(list_sort([abs(d - durations[middle]) FOR d IN durations])[middle], 1) AS spread_ms
    FROM medians
)
SELECT
    seq, trace_id, app_name, operation_name, duration_ms, median_ms, spread_ms,
    (duration_ms - median_ms) / spread_ms AS score
FROM sound_spans JOIN baselines USING (app_name, operation_name)
WHERE score > 10
