-- uses: flat_routed_fluxes
SELECT indicator, count(*) AS input_rows,
       count(DISTINCT (year, forest_unit, eco_zone, species, unfccc_land_class, age_range,
                       disturbance_type, disturbance_code)) AS report_rows,
       count(DISTINCT (forest_unit, eco_zone, species)) AS strata
FROM flat_routed_fluxes GROUP BY ALL
