SELECT * EXCLUDE (source_table, module, error) FROM raw_areas
WHERE source_table = 'raw_disturbances'
