SELECT
    attributes['landscape_token'] AS tenant,
    attributes['application_name'] AS app_name,
    coalesce(attributes['host'], attributes['host_name']) AS hostname,
    attributes['application_pid'] AS pid,
    min(epoch_ms(append_time)) AS first_seen_ms,
    max(epoch_ms(append_time)) AS last_seen_ms,
    count(*) AS spans,
    arg_max(attributes['host_ip'], seq) AS host_ip,
    arg_max(attributes['application_language'], seq) AS app_language
FROM raw_spans
WHERE tenant <> '' AND app_name <> '' AND hostname <> '' AND pid <> ''
GROUP BY ALL
