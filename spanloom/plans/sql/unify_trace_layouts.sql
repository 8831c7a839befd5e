-- uses: published_traces
SELECT
    'nested' AS layout, seq, trace_id,
    start_time.seconds AS start_seconds,
    start_time.nano_adjust AS start_nano_adjust,
    end_ms, duration_ns, overall_request_count, trace_count,
    array_to_string(
        [concat_ws(':', s.span_id, s.start_time.seconds, s.start_time.nano_adjust) FOR s IN span_list], ','
    ) AS spans
FROM trace_log
WHERE seq IN (SELECT seq FROM published_traces WHERE layout = 'nested')
UNION ALL
SELECT
    layout, seq, trace_id,
    start_ns // 1000000000 - (start_ns % 1000000000 < 0)::INT,
    ((start_ns % 1000000000 + 1000000000) % 1000000000)::INT,
    end_ms, duration_ns, overall_request_count, trace_count,
    array_to_string(
        [
            concat_ws(
                ':',
                s.span_id,
                s.start_ns // 1000000000 - (s.start_ns % 1000000000 < 0)::INT,
                (s.start_ns % 1000000000 + 1000000000) % 1000000000
            )
            FOR s IN span_list
        ],
        ','
    )
FROM published_traces
WHERE layout = 'flat'
