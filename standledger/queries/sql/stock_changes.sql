-- uses: catalogue, flux_aggregates, stock_change_terms
SELECT term.indicator, forest_unit, eco_zone, species, unfccc_land_class, year, age_range,
       sum(flux_tc * add_sub) AS flux_tc
FROM flux_aggregates total
JOIN stock_change_terms term ON term.collection = total.indicator AND term.layout = 'star'
JOIN catalogue USING (catalogue)
GROUP BY ALL
