-- uses: sound_spans
SELECT
    app_name, operation_name, spans,
    durations[-1] AS max_ms,
    durations[(spans + 1) // 2] AS p50_ms,
    durations[(spans * 95 + 99) // 100] AS p95_ms,
    durations[(spans * 99 + 99) // 100] AS p99_ms
FROM (
    SELECT app_name, operation_name, count(*) AS spans, list_sort(list(duration_ms)) AS durations
    FROM sound_spans
    GROUP BY ALL
)
