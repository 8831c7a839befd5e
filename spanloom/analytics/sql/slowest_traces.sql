-- uses: sound_spans
SELECT
    entry_operation,
    row_number() OVER (PARTITION BY entry_operation ORDER BY duration_ns DESC, trace_id)::INT AS place,
    trace_id, start_ns, duration_ns, spans
FROM (
    SELECT
        trace_id,
        first(operation_name ORDER BY start_ns, seq) AS entry_operation,
        min(start_ns) AS start_ns,
        max(end_ms) * 1000000 - min(start_ns) AS duration_ns,
        count(DISTINCT span_id) AS spans
    FROM sound_spans
    GROUP BY ALL
)
QUALIFY place <= 10
