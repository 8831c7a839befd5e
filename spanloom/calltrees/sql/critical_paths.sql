-- uses: timed_tree_spans
WITH RECURSIVE sound AS (
    SELECT * FROM timed_tree_spans WHERE end_ns > start_ns
), nested AS (
    SELECT c.*
    FROM sound c
    JOIN sound p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id AND p.span_id <> c.span_id
    WHERE c.start_ns >= p.start_ns AND c.end_ns <= p.end_ns
), picks AS (
    (
        SELECT * FROM nested
        QUALIFY row_number() OVER (PARTITION BY trace_id, parent_id ORDER BY end_ns DESC, seq) = 1
    )
    UNION ALL
    (
        SELECT n.*
        FROM picks p
        JOIN nested n ON n.trace_id = p.trace_id AND n.parent_id = p.parent_id AND n.end_ns <= p.start_ns
        QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY n.end_ns DESC, n.seq) = 1
    )
), critical AS (
    SELECT trace_id, span_id, span_id AS root_span_id, 0 AS depth, end_ns - start_ns AS ns
    FROM sound
    WHERE parent_id IS NULL
    UNION ALL
    SELECT c.trace_id, c.span_id, p.root_span_id, p.depth + 1, c.end_ns - c.start_ns
    FROM critical p JOIN picks c ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
)
SELECT
    p.trace_id, p.span_id, p.root_span_id, p.depth,
    (any_value(p.ns) - coalesce(sum(c.end_ns - c.start_ns), 0))::BIGINT AS own_ns
FROM critical p LEFT JOIN picks c ON p.trace_id = c.trace_id AND p.span_id = c.parent_id
GROUP BY ALL
