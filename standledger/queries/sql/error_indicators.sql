-- uses: error_links
SELECT year, forest_unit, eco_zone, species, module, error, sum(stand_area) AS area
FROM error_links GROUP BY ALL
