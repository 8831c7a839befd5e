-- uses: published_traces
SELECT
    layout, seq, 0 AS line_no,
    format('New trace with {} spans (id: {}, traceCount: {})', len(span_list), trace_id, trace_count) AS line
FROM published_traces
UNION ALL
SELECT
    layout, seq, place::INT,
    format(
        '{} : {} für {} mit Anzahl {} und Trace Id {}',
        s.start_ns, s.end_ms, s.operation_name, s.request_count, s.trace_id
    )
FROM (SELECT *, unnest(span_list) AS s, generate_subscripts(span_list, 1) AS place FROM published_traces)
