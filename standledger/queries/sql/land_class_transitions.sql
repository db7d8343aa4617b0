-- uses: total_disturbed_areas, disturbance_fluxes
SELECT year, unfccc_land_class_previous, unfccc_land_class, hectares AS dist_area,
       hectares / nullif(sum(hectares) OVER (PARTITION BY year, unfccc_land_class_previous), 0)
           AS share,
       coalesce(emitted, 0) AS emitted_tc, coalesce(harvested, 0) AS harvested_tc
FROM (
    SELECT year, unfccc_land_class_previous, unfccc_land_class,
           coalesce(sum(dist_area), 0) AS hectares
    FROM total_disturbed_areas WHERE year > 0 GROUP BY ALL
)
LEFT JOIN (
    SELECT year, unfccc_land_class_previous, unfccc_land_class,
           sum(flux_tc) FILTER (to_pool IN ('CO2', 'CH4', 'CO')) AS emitted,
           sum(flux_tc) FILTER (to_pool = 'Products') AS harvested
    FROM disturbance_fluxes GROUP BY ALL
) USING (year, unfccc_land_class_previous, unfccc_land_class)
