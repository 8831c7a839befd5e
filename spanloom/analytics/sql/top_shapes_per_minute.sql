-- uses: fragments
WITH per_shape AS (
    SELECT
        window_ms - (window_ms % 60000 + 60000) % 60000 AS minute_ms, shape, span_count,
        min(first_seq) AS first_seq, arg_min(trace_id, first_seq) AS trace_id, count(*) AS fragments
    FROM fragments
    WHERE scope = 'all'
    GROUP BY ALL
)
SELECT
    minute_ms,
    row_number() OVER (PARTITION BY minute_ms ORDER BY fragments DESC, first_seq)::INT AS place,
    first_seq, trace_id, span_count, fragments,
    fragments / sum(fragments) OVER (PARTITION BY minute_ms) AS share
FROM per_shape
QUALIFY place <= 10
