-- uses: spans, merged_calls
SELECT
    operation_name,
    c.hostname AS credited_host, c.app_name AS credited_app,
    s.hostname AS actual_host, s.app_name AS actual_app,
    count(*) AS spans, count(DISTINCT trace_id) AS traces
FROM spans s JOIN merged_calls c USING (window_ms, trace_id, operation_name)
WHERE c.scope = 'all' AND (s.hostname <> c.hostname OR s.app_name <> c.app_name)
GROUP BY ALL
