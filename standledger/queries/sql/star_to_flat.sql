-- uses: placed_locations, typed_events, earlier_states, pool_names
SELECT year, forest_unit, eco_zone, species, unfccc_land_class, age_range,
       forest_unit_previous, eco_zone_previous, species_previous, unfccc_land_class_previous,
       age_range_previous, disturbance_type, disturbance_code,
       source.poolname AS from_pool, sink.poolname AS to_pool, sum(fluxvalue) AS flux_tc
FROM fluxes
JOIN placed_locations USING (locationdimid)
LEFT JOIN typed_events USING (disturbancedimid)
LEFT JOIN disturbancedimension event ON event.id = fluxes.disturbancedimid
LEFT JOIN earlier_states earlier ON earlier.previouslocationdimid = event.previouslocationdimid
LEFT JOIN pool_names source ON source.id = poolsrcdimid
LEFT JOIN pool_names sink ON sink.id = pooldstdimid
GROUP BY ALL
