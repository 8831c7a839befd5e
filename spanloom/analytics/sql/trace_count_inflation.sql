-- uses: fragment_updates
SELECT
    min(seq) AS first_seq, window_ms, arg_min(trace_id, seq) AS trace_id, span_count,
    count(*) AS published_count, count(*) FILTER (is_last) AS true_count
FROM (SELECT *, seq = max(seq) OVER (PARTITION BY window_ms, trace_id) AS is_last FROM fragment_updates)
GROUP BY window_ms, shape, span_count
