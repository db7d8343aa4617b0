-- uses: flux_groups
SELECT * FROM flux_groups WHERE flux_tc > 0
