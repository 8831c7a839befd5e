WITH starts AS (
    SELECT
        seq, append_time,
        start_time.seconds * 1000000000 + start_time.nano_adjust AS start_ns,
        (start_ns - (start_ns % 1000000 + 1000000) % 1000000) // 1000000 AS start_ms
    FROM span_log
)
SELECT
    seq,
    max(start_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_ms,
    coalesce(start_ms, if(previous_ms >= 0, previous_ms, epoch_ms(append_time))) AS event_ms,
    if(start_ms IS NOT NULL, 'span', if(previous_ms >= 0, 'previous', 'clock')) AS time_source,
    event_ms - (event_ms % 4000 + 4000) % 4000 AS window_ms
FROM starts
