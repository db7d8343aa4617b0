-- uses: labelled_locations
SELECT locationdimid, batch, year, forest_unit, eco_zone, species, land_class AS unfccc_land_class,
       if(age_class_start = -1, 'N/A',
          age_class_start || if(age_class_end = -1, '+', '-' || age_class_end)) AS age_range,
       age_class_start, age_class_end, area AS own_area,
       sum(area) OVER (PARTITION BY forest_unit, eco_zone, species, year, land_class,
                                    age_class_start, age_class_end) AS stand_area
FROM labelled_locations
WHERE keys_match AND year IS NOT NULL AND land_class IS NOT NULL
  AND age_class_start IS NOT NULL AND age_class_end IS NOT NULL
