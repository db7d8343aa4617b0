-- uses: catalogue, flat_flux_indicators, flux_membership
SELECT collection AS indicator, year, forest_unit, eco_zone, species, unfccc_land_class, age_range,
       sum(flux_tc) AS flux_tc
FROM flat_flux_indicators JOIN flux_membership USING (indicator) JOIN catalogue USING (catalogue)
GROUP BY ALL
