WITH counts AS (
    SELECT
        attributes['application_name'] AS app_name,
        epoch_ms(date_trunc('minute', append_time)) // 60000 AS minute,
        count(*) AS spans,
        count_if(coalesce(status_code, 0) != 0) AS failed
    FROM raw_spans
    WHERE app_name != ''
    GROUP BY ALL
),
burning AS (
    SELECT
        app_name, minute + age AS burning_minute,
        sum(if(age = 0, spans, 0)) AS own_spans, sum(if(age = 0, failed, 0)) AS own_failed
    FROM (SELECT *, unnest(range(60)) AS age FROM counts)
    WHERE minute + age <= (SELECT max(minute) FROM counts)
    GROUP BY app_name, minute + age
    HAVING 10000 * sum(failed) > 144 * sum(spans)
        AND 10000 * sum(failed) FILTER (age < 5) > 144 * sum(spans) FILTER (age < 5)
)
SELECT
    app_name,
    min(burning_minute) * 60000 AS from_ms,
    (nullif(max(burning_minute), (SELECT max(minute) FROM counts)) + 1) * 60000 AS until_ms,
    sum(own_spans)::BIGINT AS spans,
    sum(own_failed)::BIGINT AS failed_spans
FROM (
    SELECT *, burning_minute - row_number() OVER (PARTITION BY app_name ORDER BY burning_minute) AS run
    FROM burning
)
GROUP BY app_name, run
