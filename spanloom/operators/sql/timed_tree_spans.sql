-- The first delivery with complete times of every span.
-- uses: deliveries
SELECT * FROM deliveries
WHERE start_ns IS NOT NULL AND end_ns IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY seq) = 1
