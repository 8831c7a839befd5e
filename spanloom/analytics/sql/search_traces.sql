-- uses: spans
WITH tested AS (
    SELECT *, regexp_matches(operation_name, '[sS][tT][oO][rR][eE][.]') AND duration_ms >= 50 AS hit
    FROM spans
)
SELECT seq, trace_id, span_id, operation_name, app_name, duration_ms, start_ns - first_ns AS offset_ns, hit
FROM tested
JOIN (
    SELECT trace_id, min(start_ns) AS first_ns
    FROM tested
    GROUP BY ALL
    HAVING bool_or(hit) AND count(DISTINCT nullif(app_name, '')) >= 2
) USING (trace_id)
