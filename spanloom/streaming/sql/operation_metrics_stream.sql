-- uses: sound_spans
SELECT
    start_ms // 60000 * 60000 AS minute_ms, app_name, operation_name,
    count(*) AS spans, sum(request_count)::BIGINT AS requests,
    sum(duration_ms)::BIGINT AS total_ms, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms
FROM sound_spans
GROUP BY ALL
