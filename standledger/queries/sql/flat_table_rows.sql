-- uses: flat_ages, flat_disturbances, flat_error_indicators
SELECT 'raw_ages' AS table_name, * RENAME (area AS amount) FROM flat_ages
UNION ALL BY NAME SELECT 'raw_pools' AS table_name, * RENAME (pool_tc AS amount) FROM raw_pools
UNION ALL BY NAME SELECT 'raw_fluxes' AS table_name, * RENAME (flux_tc AS amount) FROM raw_fluxes
UNION ALL BY NAME SELECT 'raw_disturbances' AS table_name, * RENAME (area AS amount)
FROM flat_disturbances
UNION ALL BY NAME SELECT 'raw_errors' AS table_name, * RENAME (area AS amount)
FROM flat_error_indicators
