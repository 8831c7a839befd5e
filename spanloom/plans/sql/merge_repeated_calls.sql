-- uses: merged_calls
SELECT * EXCLUDE (scope, start_ms, received) FROM merged_calls WHERE scope = 'all'
