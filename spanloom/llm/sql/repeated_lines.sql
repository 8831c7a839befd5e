WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, line_no, lead(line_no, 2) OVER onward AS last_line_no,
        [line, lead(line, 1) OVER onward, lead(line, 2) OVER onward] AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW onward AS (PARTITION BY doc_id ORDER BY line_no)
),
later AS (
    SELECT * FROM windows
    WHERE last_line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(line_no, last_line_no + 1)) AS line_no, true AS is_removed
    FROM later
)
SELECT doc_id,
    if(count(line) > 0,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), ''),
        NULL) AS text,
    count(is_removed) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
