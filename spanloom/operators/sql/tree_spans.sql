-- The first delivery of every span.
-- uses: deliveries
SELECT * FROM deliveries
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY seq) = 1
