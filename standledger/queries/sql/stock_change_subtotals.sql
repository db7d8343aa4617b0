-- uses: stock_changes, age_indicators
WITH changes AS (
    SELECT indicator, year,
           (3 - bit_count(grouping(eco_zone, forest_unit, species)))::INTEGER AS level,
           eco_zone, forest_unit, species, sum(flux_tc) AS flux_tc
    FROM stock_changes WHERE year > 0
    GROUP BY indicator, year, ROLLUP (eco_zone, forest_unit, species)
), land AS (
    SELECT (year, (3 - bit_count(grouping(eco_zone, forest_unit, species)))::INTEGER,
            eco_zone, forest_unit, species) AS labels, sum(area) AS area
    FROM age_indicators GROUP BY year, ROLLUP (eco_zone, forest_unit, species)
)
SELECT changes.*, area, flux_tc / nullif(area, 0) AS flux_tc_per_ha
FROM changes LEFT JOIN land
  ON labels IS NOT DISTINCT FROM (year, level, eco_zone, forest_unit, species)
