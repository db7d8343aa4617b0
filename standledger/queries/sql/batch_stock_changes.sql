-- uses: batch_flux_aggregates, stock_change_terms
SELECT batch, indicator, year, forest_unit, eco_zone, species, unfccc_land_class, age_range,
       sum(flux_tc * add_sub) AS flux_tc
FROM batch_flux_aggregates JOIN stock_change_terms USING (catalogue, collection)
WHERE layout = 'star'
GROUP BY ALL
