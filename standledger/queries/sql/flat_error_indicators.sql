SELECT year, forest_unit, eco_zone, species, module, error, area
FROM raw_areas WHERE source_table = 'raw_errors'
