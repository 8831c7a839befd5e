-- A caller is on its own between two moments if as many callees have ended as have started.
-- uses: timed_tree_spans
WITH sound AS (
    SELECT * FROM timed_tree_spans WHERE end_ns >= start_ns
), moments AS (
    SELECT seq, unnest([start_ns, end_ns]) AS at_ns, 0 AS change FROM sound
    UNION ALL
    SELECT p.seq, least(greatest(unnest([c.start_ns, c.end_ns]), p.start_ns), p.end_ns), unnest([1, -1])
    FROM sound c
    JOIN sound p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id AND p.span_id <> c.span_id
), stretches AS (
    SELECT seq, sum(change) OVER in_order AS running, lead(at_ns) OVER in_order - at_ns AS ns
    FROM moments
    WINDOW in_order AS (PARTITION BY seq ORDER BY at_ns)
)
SELECT
    app_name, operation_name, count(*) AS spans, sum(end_ns - start_ns)::BIGINT AS total_ns,
    coalesce(sum(own_ns), 0)::BIGINT AS self_ns
FROM sound JOIN (SELECT seq, sum(ns) FILTER (running = 0) AS own_ns FROM stretches GROUP BY ALL) USING (seq)
GROUP BY ALL
