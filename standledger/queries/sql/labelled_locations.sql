SELECT place.id AS locationdimid, place.area, strata.id AS set_id, strata.jobid AS batch,
       strata.forest_unit, strata.eco_zone, strata.species, calendar.year,
       land.name AS land_class, ages.startage AS age_class_start, ages.endage AS age_class_end,
       strata.id IS NOT NULL AND calendar.id IS NOT NULL AND land.id IS NOT NULL
         AND ages.id IS NOT NULL
           AS keys_match
FROM locationdimension place
LEFT JOIN classifiersetdimension strata ON strata.id = place.classifiersetdimid
LEFT JOIN smalldimensions calendar
  ON calendar.source_table = 'datedimension' AND calendar.id = place.datedimid
LEFT JOIN smalldimensions land
  ON land.source_table = 'landclassdimension' AND land.id = place.landclassdimid
LEFT JOIN smalldimensions ages
  ON ages.source_table = 'ageclassdimension' AND ages.id = place.ageclassdimid
