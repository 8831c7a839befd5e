-- uses: fragments
SELECT
    min(first_seq) AS first_seq,
    arg_min(trace_id, first_seq) AS trace_id,
    array_to_string([array_to_string(names, chr(9)) FOR names IN f.shape], chr(10)) AS shape,
    span_count,
    count(*) AS fragments,
    count(DISTINCT window_ms) AS windows,
    min(window_ms) AS first_window_ms,
    max(window_ms) AS last_window_ms
FROM fragments f
WHERE scope = 'all'
GROUP BY f.shape, span_count
