-- uses: pool_indicators, age_indicators
WITH stocks AS (
    SELECT indicator, year, eco_zone, species, sum(pool_tc) AS pool_tc FROM pool_indicators
    GROUP BY ALL
), land AS (
    SELECT (year, eco_zone, species) AS labels, sum(area) AS area FROM age_indicators GROUP BY ALL
), densities AS (
    SELECT stocks.*, area, pool_tc / nullif(area, 0) AS pool_tc_per_ha
    FROM stocks LEFT JOIN land ON labels IS NOT DISTINCT FROM (year, eco_zone, species)
)
SELECT b.*, b.pool_tc_per_ha - a.pool_tc_per_ha AS change_tc_per_ha
FROM densities b
LEFT JOIN densities a
  ON a.year = b.year - 1
 AND (a.indicator, a.eco_zone, a.species) IS NOT DISTINCT FROM (b.indicator, b.eco_zone, b.species)
