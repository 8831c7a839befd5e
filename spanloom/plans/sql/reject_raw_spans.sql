SELECT
    seq,
    CASE
        WHEN coalesce(octet_length(trace_id), 0) < 16 THEN 'short_trace_id'
        WHEN coalesce(octet_length(span_id), 0) < 8 THEN 'short_span_id'
        WHEN map_contains(attributes, 'method_fqn') IS NOT TRUE THEN 'no_method_fqn'
        WHEN NOT map_contains(attributes, 'host') THEN 'no_host'
        WHEN NOT map_contains(attributes, 'application_name') THEN 'no_application_name'
    END AS reason,
    lower(hex(trace_id)) AS trace_id,
    lower(hex(span_id)) AS span_id,
    attributes['application_name'] AS app_name
FROM raw_spans
WHERE reason IS NOT NULL
