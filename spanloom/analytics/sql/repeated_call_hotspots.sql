-- uses: spans
SELECT
    app_name, operation_name,
    count(*) AS traces,
    count(*) FILTER (calls >= 10) AS looping_traces,
    sum(calls) FILTER (calls >= 10)::BIGINT AS looped_calls,
    max(calls) AS max_calls,
    first(trace_id ORDER BY calls DESC, trace_id) AS worst_trace_id
FROM (SELECT app_name, operation_name, trace_id, count(DISTINCT span_id) AS calls FROM spans GROUP BY ALL)
GROUP BY ALL
HAVING max(calls) >= 10
