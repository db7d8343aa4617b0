-- uses: catalogue, flat_flux_aggregates, stock_change_terms
SELECT term.indicator, year, forest_unit, eco_zone, species, unfccc_land_class, age_range,
       sum(if(add_sub = 1, flux_tc, -flux_tc)) AS flux_tc
FROM flat_flux_aggregates total
JOIN stock_change_terms term ON term.collection = total.indicator AND term.layout = 'flat'
JOIN catalogue USING (catalogue)
GROUP BY ALL
