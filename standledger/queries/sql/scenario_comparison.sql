-- uses: stock_changes, flat_stock_changes, age_indicators, flat_ages
SELECT *, scenario_tc - baseline_tc AS difference_tc,
       sum(scenario_tc - baseline_tc) OVER (PARTITION BY indicator, forest_unit ORDER BY year)
           AS cumulative_difference_tc
FROM (
    SELECT indicator, forest_unit, year,
           coalesce(sum(baseline), 0) AS baseline_tc, coalesce(sum(scenario), 0) AS scenario_tc
    FROM (
        SELECT * RENAME (flux_tc AS baseline) FROM stock_changes
        UNION ALL BY NAME SELECT * RENAME (flux_tc AS scenario) FROM flat_stock_changes
    ) side
    SEMI JOIN (
        SELECT forest_unit, year FROM age_indicators INTERSECT SELECT forest_unit, year
        FROM flat_ages
    ) shared ON shared.year = side.year AND shared.forest_unit IS NOT DISTINCT FROM side.forest_unit
    GROUP BY ALL
)
