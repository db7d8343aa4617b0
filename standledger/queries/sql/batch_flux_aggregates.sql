-- uses: catalogue, batch_flux_groups, flux_membership
SELECT catalogue, batch, collection, year, forest_unit, eco_zone, species, unfccc_land_class,
       age_range,
       sum(tonnes) AS flux_tc
FROM batch_flux_groups JOIN flux_membership USING (indicator) JOIN catalogue USING (catalogue)
WHERE tonnes > 0
GROUP BY ALL
