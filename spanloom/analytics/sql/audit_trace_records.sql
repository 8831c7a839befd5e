-- uses: published_traces
WITH complete AS (
    SELECT
        *,
        [s.start_ns FOR s IN span_list] AS starts,
        row_number() OVER (
            PARTITION BY trace_id, start_ns, end_ms, duration_ns, overall_request_count, trace_count, span_list
            ORDER BY seq
        ) AS copy_no
    FROM published_traces
    WHERE layout = 'nested'
)
SELECT seq, 'incomplete' AS finding, trace_id FROM trace_log ANTI JOIN complete USING (seq)
UNION ALL SELECT seq, 'empty', trace_id FROM complete WHERE len(span_list) = 0
UNION ALL SELECT seq, 'unsorted', trace_id FROM complete WHERE starts <> list_sort(starts)
UNION ALL SELECT seq, 'foreign_spans', trace_id FROM complete
    WHERE list_contains([s.trace_id <> trace_id FOR s IN span_list], true)
UNION ALL SELECT seq, 'stale_duration', trace_id FROM complete WHERE duration_ns <> end_ms * 1000000 - start_ns
UNION ALL SELECT seq, 'negative_duration', trace_id FROM complete WHERE duration_ns < 0
UNION ALL SELECT seq, 'repeat', trace_id FROM complete WHERE copy_no > 1
