-- uses: published_traces
SELECT
    seq,
    (place - 1)::INT AS span_index,
    trace_id,
    trace_count,
    len(span_list)::INT AS span_count,
    (row_number() OVER (PARTITION BY seq ORDER BY s.start_ns, place) - 1)::INT AS start_rank,
    s.trace_id AS span_trace_id,
    s.span_id,
    s.start_ns,
    s.start_ns - t.start_ns AS offset_ns,
    s.end_ms, s.duration_ms, s.operation_name, s.request_count, s.hostname, s.app_name
FROM (
    SELECT *, unnest(span_list) AS s, generate_subscripts(span_list, 1) AS place
    FROM published_traces
    WHERE layout = 'nested'
) t
