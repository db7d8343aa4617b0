-- uses: star_report_rows, flat_report_rows
SELECT layout, report, indicator, year, count(*) AS row_count, sum(amount) AS total
FROM (
    SELECT 'star' AS layout, * FROM star_report_rows
    UNION ALL BY NAME SELECT 'flat' AS layout, * FROM flat_report_rows
)
WHERE report IN ('v_flux_indicators', 'v_flux_indicator_aggregates', 'v_stock_change_indicators',
                 'v_pool_indicators')
GROUP BY ALL
