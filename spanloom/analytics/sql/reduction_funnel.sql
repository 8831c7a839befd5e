-- uses: clocked_spans, reduced_traces
SELECT
    window_ms,
    count(*) AS received,
    count(*) FILTER (is_late) AS late,
    count(DISTINCT (trace_id, operation_name)) FILTER (NOT is_late) AS merged_spans,
    count(DISTINCT trace_id) FILTER (NOT is_late) AS fragments,
    coalesce(any_value(shapes), 0) AS reduced_traces,
    coalesce(any_value(shape_spans), 0)::BIGINT AS published_spans
FROM clocked_spans
LEFT JOIN (
    SELECT window_ms, count(*) AS shapes, sum(len(shape)) AS shape_spans FROM reduced_traces GROUP BY ALL
) USING (window_ms)
GROUP BY ALL
