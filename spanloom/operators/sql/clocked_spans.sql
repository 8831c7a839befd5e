-- Spans with the stream's clock at their arrival.
-- uses: spans
SELECT *, coalesce(stream_ms >= window_ms + 6000, false) AS is_late
FROM (
    SELECT
        *,
        max(start_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
    FROM spans
)
