-- uses: placed_locations
SELECT year, forest_unit, eco_zone, species, unfccc_land_class, age_range, sum(area) AS area
FROM agearea JOIN placed_locations USING (locationdimid)
WHERE year > 0
  AND ageclassdimid IN (SELECT id FROM smalldimensions WHERE source_table = 'ageclassdimension')
GROUP BY ALL
