-- uses: merged_calls, fragments, reduced_traces
SELECT
    app_name, operation_name,
    sum(requests)::BIGINT AS requests,
    sum(implied)::BIGINT AS implied_requests,
    sum(abs(implied - requests))::BIGINT AS miscounted_requests
FROM (
    SELECT
        r.window_ms, r.shape, own.app_name, own.operation_name,
        sum(own.request_count) AS requests,
        sum(shown.request_count) AS implied
    FROM fragments f
    JOIN reduced_traces r ON r.window_ms = f.window_ms AND r.shape = f.shape
    JOIN merged_calls own
        ON own.scope = f.scope AND own.window_ms = f.window_ms AND own.trace_id = f.trace_id
    JOIN merged_calls shown
        ON shown.scope = f.scope AND shown.window_ms = f.window_ms
        AND shown.trace_id = r.last_trace_id AND shown.operation_name = own.operation_name
    WHERE f.scope = 'accepted'
    GROUP BY ALL
)
GROUP BY ALL
