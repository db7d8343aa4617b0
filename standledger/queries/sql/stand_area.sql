-- uses: labelled_locations
SELECT forest_unit, eco_zone, species, year, land_class, age_class_start, age_class_end,
       sum(area) AS area
FROM labelled_locations WHERE keys_match GROUP BY ALL
