-- uses: spans
SELECT
    seq, epoch_ms(start_ms)::DATE AS event_date, hour(epoch_ms(start_ms))::INT AS event_hour,
    trace_id, span_id, start_ns, end_ms, duration_ms, operation_name, request_count, hostname, app_name
FROM spans
