-- uses: stock_changes
SELECT year, forest_unit, eco_zone, species,
       rank() OVER (PARTITION BY year ORDER BY tonnes)::INTEGER AS source_rank,
       tonnes AS flux_tc, tonnes / sum(tonnes) OVER (PARTITION BY year) AS share
FROM (
    SELECT year, forest_unit, eco_zone, species, sum(flux_tc) AS tonnes
    FROM stock_changes WHERE indicator = 'Net balance' AND year > 0 GROUP BY ALL
)
WHERE tonnes < 0
QUALIFY source_rank <= 10
