-- uses: catalogue, flux_indicators, flux_membership, stock_change_terms
WITH collections AS (
    SELECT catalogue, collection, forest_unit, eco_zone, species, unfccc_land_class, year,
           age_range,
           round(sum(round(flux_tc, 6)::FLOAT::DOUBLE), 6)::FLOAT::DOUBLE AS tonnes
    FROM flux_indicators JOIN flux_membership USING (indicator) JOIN catalogue USING (catalogue)
    GROUP BY ALL
)
SELECT indicator, forest_unit, eco_zone, species, unfccc_land_class, year, age_range,
       round(sum(tonnes * add_sub), 6)::FLOAT AS flux_tc
FROM collections JOIN stock_change_terms USING (catalogue, collection)
WHERE layout = 'star'
GROUP BY ALL
