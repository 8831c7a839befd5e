WITH described AS (SELECT coalesce(attributes['application_name'], '') AS app_name, attributes FROM raw_spans)
SELECT
    app_name,
    entry.key AS attribute_key,
    count(*) AS spans,
    count(*) / any_value(total) AS coverage,
    count(*) - count(entry.value) AS not_text,
    count(DISTINCT entry.value) AS distinct_values,
    max(strlen(entry.value)) AS max_bytes
FROM (SELECT app_name, unnest(map_entries(attributes)) AS entry FROM described)
JOIN (SELECT app_name, count(*) AS total FROM described GROUP BY ALL) USING (app_name)
GROUP BY ALL
