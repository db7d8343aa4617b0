-- uses: pool_indicators, age_indicators
SELECT p.*, a.area, p.pool_tc / a.area AS pool_tc_per_ha
FROM pool_indicators p
JOIN age_indicators a
  ON (a.year, a.forest_unit, a.eco_zone, a.species, a.unfccc_land_class, a.age_range)
     IS NOT DISTINCT FROM
     (p.year, p.forest_unit, p.eco_zone, p.species, p.unfccc_land_class, p.age_range)
WHERE p.pool_tc IS NOT NULL AND a.area > 0
