-- The span-log records without nulls.
SELECT *, start_ms - (start_ms % 4000 + 4000) % 4000 AS window_ms
FROM (
    SELECT
        *,
        epoch_ms(append_time) AS append_ms,
        start_time.seconds * 1000000000 + start_time.nano_adjust AS start_ns,
        (start_ns - (start_ns % 1000000 + 1000000) % 1000000) // 1000000 AS start_ms
    FROM span_log
)
WHERE COLUMNS(*) IS NOT NULL
