-- uses: spans
WITH compared AS (
    SELECT
        *,
        (start_ns, end_ms, duration_ms, operation_name, request_count, hostname, app_name) AS content,
        row_number() OVER same_span > 1 AS is_repeat,
        content <> first(content) OVER same_span AS is_changed
    FROM spans
    WINDOW same_span AS (PARTITION BY trace_id, span_id ORDER BY seq)
), per_host AS (
    SELECT
        hostname,
        count(*) AS deliveries,
        count(*) FILTER (is_repeat) AS repeats,
        count(*) FILTER (is_changed) AS changed_repeats,
        list_sort(list(append_ms - end_ms) FILTER (NOT is_repeat AND end_ms > 0)) AS lags
    FROM compared
    GROUP BY ALL
)
SELECT
    * EXCLUDE (lags),
    lags[(len(lags) + 1) // 2] AS median_lag_ms,
    lags[(len(lags) * 99 + 99) // 100] AS p99_lag_ms,
    lags[-1] AS max_lag_ms
FROM per_host
