-- uses: clocked_spans
SELECT * FROM clocked_spans WHERE NOT is_late
