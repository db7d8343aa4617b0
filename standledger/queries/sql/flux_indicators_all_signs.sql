-- uses: flux_groups
SELECT * FROM flux_groups
