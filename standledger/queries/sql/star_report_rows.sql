-- uses: flux_indicators, flux_aggregates, stock_changes, pool_indicators, age_indicators
-- uses: error_indicators, disturbance_indicators, total_disturbed_areas, disturbance_fluxes
WITH moved AS (
    SELECT 'v_flux_indicators' AS report, indicator, year, flux_tc AS amount FROM flux_indicators
    UNION ALL SELECT 'v_flux_indicator_aggregates', indicator, year, flux_tc FROM flux_aggregates
    UNION ALL SELECT 'v_stock_change_indicators', indicator, year, flux_tc FROM stock_changes
), years AS (
    SELECT DISTINCT year,
           unnest(['v_flux_indicators', 'v_flux_indicator_aggregates',
                   'v_stock_change_indicators']) AS report
    FROM age_indicators
)
SELECT * FROM moved
UNION ALL SELECT report || '_density', indicator, year, coalesce(sum(amount), 0)
          FROM years LEFT JOIN moved USING (report, year) GROUP BY ALL
UNION ALL SELECT 'v_pool_indicators', indicator, year, pool_tc FROM pool_indicators
UNION ALL SELECT 'v_age_indicators', NULL, year, area FROM age_indicators
UNION ALL SELECT 'v_error_indicators', NULL, year, area FROM error_indicators
UNION ALL SELECT 'v_disturbance_indicators', NULL, year, dist_carbon FROM disturbance_indicators
UNION ALL SELECT 'v_total_disturbed_areas', NULL, year, dist_area FROM total_disturbed_areas
UNION ALL SELECT 'v_disturbance_fluxes', NULL, year, flux_tc FROM disturbance_fluxes
