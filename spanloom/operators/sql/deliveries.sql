-- The raw spans that have ids.
SELECT
    seq, append_time,
    lower(hex(trace_id)) AS trace_id,
    lower(hex(span_id)) AS span_id,
    nullif(lower(hex(parent_span_id)), '') AS parent_id,
    start_time.seconds * 1000000000 + start_time.nanos AS start_ns,
    end_time.seconds * 1000000000 + end_time.nanos AS end_ns,
    coalesce(status_code, 0) <> 0 AS failed,
    coalesce(attributes['method_fqn'], '') AS operation_name,
    coalesce(attributes['application_name'], '') AS app_name,
    coalesce(attributes['host'], attributes['host_name']) AS hostname
FROM raw_spans
WHERE octet_length(trace_id) > 0 AND octet_length(span_id) > 0
