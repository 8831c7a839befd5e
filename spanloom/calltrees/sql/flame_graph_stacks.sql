-- uses: timed_tree_spans
WITH RECURSIVE stacks AS (
    SELECT trace_id, span_id, end_ns - start_ns AS ns, replace(operation_name, ';', ':') AS call_stack, 1 AS depth
    FROM timed_tree_spans
    WHERE parent_id IS NULL
    UNION ALL
    SELECT
        c.trace_id, c.span_id, c.end_ns - c.start_ns,
        p.call_stack || ';' || replace(c.operation_name, ';', ':'), p.depth + 1
    FROM stacks p JOIN timed_tree_spans c ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
)
SELECT
    call_stack, depth, count(*) AS spans, count(DISTINCT trace_id) AS traces,
    sum(greatest(ns, 0))::BIGINT AS total_ns
FROM stacks
GROUP BY ALL
