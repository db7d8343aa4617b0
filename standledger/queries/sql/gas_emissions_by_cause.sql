SELECT *, co2_t + 28 * ch4_t AS co2e_t
FROM (
    SELECT year, unfccc_land_class,
           coalesce(nullif(disturbance_type, ''), 'Annual Process') AS cause,
           coalesce(sum(flux_tc) FILTER (to_pool = 'CO2'), 0) * 44 / 12 AS co2_t,
           coalesce(sum(flux_tc) FILTER (to_pool = 'CH4'), 0) * 16 / 12 AS ch4_t,
           coalesce(sum(flux_tc) FILTER (to_pool = 'CO'), 0) * 28 / 12 AS co_t
    FROM raw_fluxes WHERE year > 0 AND to_pool IN ('CO2', 'CH4', 'CO') GROUP BY ALL
)
