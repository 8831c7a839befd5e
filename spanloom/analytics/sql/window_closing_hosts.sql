-- uses: spans
WITH closers AS (
    SELECT
        w.window_ms,
        min(s.seq) AS seq,
        arg_min(s.hostname, s.seq) AS hostname,
        arg_min(s.start_ms - s.append_ms, s.seq) AS lead_ms
    FROM (SELECT DISTINCT window_ms FROM spans) w
    JOIN spans s ON s.start_ms >= w.window_ms + 6000
    GROUP BY ALL
)
SELECT
    c.hostname, count(DISTINCT c.window_ms) AS windows, count(*) AS late_spans,
    count(DISTINCT s.trace_id) AS traces, max(c.lead_ms) AS max_lead_ms
FROM spans s JOIN closers c ON c.window_ms = s.window_ms AND c.seq < s.seq
GROUP BY ALL
