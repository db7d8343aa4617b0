-- uses: placed_locations
SELECT locationdimid AS previouslocationdimid, batch AS previous_batch,
       forest_unit AS forest_unit_previous, eco_zone AS eco_zone_previous,
       species AS species_previous,
       unfccc_land_class AS unfccc_land_class_previous, age_range AS age_range_previous
FROM placed_locations
