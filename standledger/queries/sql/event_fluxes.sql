-- uses: placed_locations, typed_events, earlier_states
SELECT forest_unit, eco_zone, species, forest_unit_previous, eco_zone_previous, species_previous,
       unfccc_land_class, unfccc_land_class_previous, year, disturbance_code, disturbance_type,
       age_range_previous AS pre_dist_age_range, age_range AS post_dist_age_range,
       locationdimid, moduleinfodimid, disturbancedimid, event_area, poolsrcdimid, pooldstdimid,
       fluxvalue
FROM fluxes
JOIN placed_locations USING (locationdimid)
JOIN typed_events USING (disturbancedimid)
JOIN earlier_states USING (previouslocationdimid)
WHERE year > 0
