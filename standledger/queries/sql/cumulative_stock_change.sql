-- uses: flat_stock_changes
SELECT *, sum(flux_tc) OVER (PARTITION BY indicator, forest_unit ORDER BY year) AS cumulative_tc,
       avg(flux_tc) OVER (PARTITION BY indicator, forest_unit ORDER BY year
                          RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS five_year_mean_tc
FROM (
    SELECT indicator, forest_unit, year, coalesce(sum(flux_tc), 0) AS flux_tc
    FROM flat_stock_changes WHERE year > 0 GROUP BY ALL
)
