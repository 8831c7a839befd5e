-- The spans whose duration means something.
-- uses: spans
SELECT * FROM spans WHERE start_ns > 0 AND duration_ms >= 0
