-- uses: flat_flux_indicators, flat_flux_aggregates, flat_stock_changes, flat_pool_indicators
-- uses: flat_age_indicators, flat_error_indicators, flat_disturbance_fluxes
-- uses: flat_disturbance_indicators, flat_total_disturbed_areas
SELECT 'v_flux_indicators' AS report, indicator, year, forest_unit, flux_tc AS amount
FROM flat_flux_indicators
UNION ALL SELECT 'v_flux_indicator_aggregates', indicator, year, forest_unit, flux_tc
FROM flat_flux_aggregates
UNION ALL SELECT 'v_stock_change_indicators', indicator, year, forest_unit, flux_tc
FROM flat_stock_changes
UNION ALL SELECT 'v_pool_indicators', indicator, year, forest_unit, pool_tc
FROM flat_pool_indicators
UNION ALL SELECT 'v_age_indicators', NULL, year, forest_unit, area FROM flat_age_indicators
UNION ALL SELECT 'v_error_indicators', NULL, year, forest_unit, area FROM flat_error_indicators
UNION ALL SELECT 'v_disturbance_fluxes', NULL, year, forest_unit, flux_tc
FROM flat_disturbance_fluxes
UNION ALL SELECT 'v_disturbance_indicators', NULL, year, forest_unit, dist_carbon
FROM flat_disturbance_indicators
UNION ALL SELECT 'v_total_disturbed_areas', NULL, year, forest_unit, dist_area
FROM flat_total_disturbed_areas
