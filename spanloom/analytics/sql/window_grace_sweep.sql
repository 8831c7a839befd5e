-- uses: clocked_spans
WITH settings AS (
    SELECT window_s, unnest([0, 2, 10, 60]) AS grace_s FROM (SELECT unnest([4, 10, 60]) AS window_s)
), judged AS (
    SELECT
        window_s, grace_s, trace_id,
        window_s * 1000 AS size_ms,
        start_ms - (start_ms % size_ms + size_ms) % size_ms AS begin_ms,
        coalesce(stream_ms >= begin_ms + size_ms + grace_s * 1000, false) AS dropped
    FROM clocked_spans, settings
), per_trace AS (
    SELECT
        window_s, grace_s, trace_id,
        count(*) FILTER (dropped) AS late, count(DISTINCT begin_ms) FILTER (NOT dropped) AS windows
    FROM judged
    GROUP BY ALL
)
SELECT
    window_s, grace_s,
    coalesce(sum(late), 0)::BIGINT AS late_spans,
    coalesce(sum(windows), 0)::BIGINT AS fragments,
    count(*) FILTER (windows > 1) AS split_traces,
    count(*) FILTER (windows = 0) AS lost_traces
FROM settings LEFT JOIN per_trace USING (window_s, grace_s)
GROUP BY ALL
