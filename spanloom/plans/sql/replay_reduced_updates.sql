-- uses: reduced_updates
SELECT * FROM reduced_updates
