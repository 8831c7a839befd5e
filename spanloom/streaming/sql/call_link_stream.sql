-- uses: deliveries
SELECT
    c.seq AS callee_seq, p.seq AS caller_seq, c.trace_id,
    p.operation_name AS caller_operation, c.operation_name AS callee_operation,
    p.app_name AS caller_app, c.app_name AS callee_app
FROM deliveries c
JOIN deliveries p ON p.trace_id = c.trace_id AND p.span_id = c.parent_id AND p.span_id <> c.span_id
WHERE abs(epoch_ms(c.append_time) - epoch_ms(p.append_time)) <= 30000
