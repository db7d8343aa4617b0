-- uses: placed_locations
SELECT locationdimid, forest_unit, eco_zone, species, year, unfccc_land_class AS land_class,
       age_range, stand_area AS area
FROM placed_locations
