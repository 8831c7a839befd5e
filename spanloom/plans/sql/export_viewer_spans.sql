SELECT
    lower(hex(trace_id))[:32] AS trace_id,
    lower(hex(span_id))[:16] AS span_id,
    if(octet_length(parent_span_id) >= 8, lower(hex(parent_span_id))[:16], NULL) AS parent_id,
    nullif(attributes['method_fqn'], '') AS name,
    nullif(attributes['application_name'], '') AS service_name,
    (start_ns - (start_ns % 1000 + 1000) % 1000) // 1000 AS timestamp_us,
    if(end_ns >= start_ns, greatest((end_ns - start_ns) // 1000, 1), NULL) AS duration_us,
    coalesce(list_aggregate(
        [tag.key || '=' || tag.value FOR tag IN list_sort(tags)], 'string_agg', chr(10)
    ), '') AS tags
FROM (
    SELECT
        *,
        start_time.seconds * 1000000000 + start_time.nanos AS start_ns,
        end_time.seconds * 1000000000 + end_time.nanos AS end_ns,
        coalesce(status_code, 0) != 0 AS failed,
        list_concat(
            [
                entry FOR entry IN map_entries(attributes)
                IF entry.value IS NOT NULL
                    AND entry.key NOT IN ('method_fqn', 'application_name')
                    AND NOT (failed AND entry.key = 'error')
            ],
            if(failed, [{key: 'error', value: status_code::VARCHAR}], [])
        ) AS tags
    FROM raw_spans
    WHERE octet_length(trace_id) >= 16 AND octet_length(span_id) >= 8 AND start_ns IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY hex(trace_id)[:32], hex(span_id)[:16])
)
