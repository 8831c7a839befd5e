-- uses: patterns
WITH total AS (
    SELECT sum(traces) AS total FROM patterns
), entries AS (
    SELECT pattern_id, traces, unnest(names) AS name FROM patterns
), frequent AS (
    SELECT *, sum(traces) OVER (PARTITION BY name) / total AS own
    FROM entries, total
    QUALIFY sum(traces) OVER (PARTITION BY name) * 100 >= total
), subsets AS (
    SELECT [a.name, b.name] AS names, a.own * b.own AS by_chance, a.traces, a.total
    FROM frequent a JOIN frequent b USING (pattern_id)
    WHERE a.name < b.name
    UNION ALL
    SELECT [a.name, b.name, c.name], a.own * b.own * c.own, a.traces, a.total
    FROM frequent a JOIN frequent b USING (pattern_id) JOIN frequent c USING (pattern_id)
    WHERE a.name < b.name AND b.name < c.name
)
SELECT
    array_to_string(names, chr(10)) AS operations,
    len(names)::INT AS set_size,
    sum(traces)::BIGINT AS traces,
    sum(traces) / total AS support,
    sum(traces) / total / any_value(by_chance) AS lift
FROM subsets
GROUP BY names, total
HAVING sum(traces) * 100 >= total AND sum(traces) >= 2
