-- uses: flat_routed_fluxes
SELECT indicator, year, forest_unit, eco_zone, species, unfccc_land_class, age_range,
       disturbance_type, disturbance_code, sum(flux_tc) AS flux_tc
FROM flat_routed_fluxes GROUP BY ALL
