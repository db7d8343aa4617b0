SELECT year, forest_unit, eco_zone, species, unfccc_land_class, age_range, area
FROM raw_areas WHERE source_table = 'raw_ages'
