-- uses: placed_events
SELECT forest_unit, eco_zone, species, forest_unit_previous, eco_zone_previous, species_previous,
       unfccc_land_class, unfccc_land_class_previous, year, disturbance_code, disturbance_type,
       sum(event_area) AS dist_area
FROM placed_events GROUP BY ALL
