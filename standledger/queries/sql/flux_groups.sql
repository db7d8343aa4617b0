-- uses: routed_fluxes, placed_locations, typed_events
SELECT flux_indicator_id, forest_unit, eco_zone, species, unfccc_land_class, indicator, year,
       disturbance_code, disturbance_type, age_range, sum(fluxvalue) AS flux_tc
FROM routed_fluxes
JOIN placed_locations USING (locationdimid)
LEFT JOIN typed_events USING (disturbancedimid)
GROUP BY ALL
