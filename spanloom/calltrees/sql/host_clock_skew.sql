-- uses: timed_tree_spans
SELECT
    p.hostname AS caller_host, c.hostname AS callee_host,
    count(*) AS calls, count(*) FILTER (c.start_ns < p.start_ns) AS early_calls,
    list_sort(list((c.start_ns - p.start_ns + c.end_ns - p.end_ns) >> 1))[(count(*) + 1) // 2]
        AS median_offset_ns
FROM timed_tree_spans c
JOIN timed_tree_spans p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
WHERE p.hostname NOT IN ('', c.hostname) AND c.hostname <> ''
GROUP BY ALL
