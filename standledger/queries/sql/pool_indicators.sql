-- uses: catalogue, pool_indicator_rules, placed_locations
SELECT indicator_id, forest_unit, eco_zone, species, unfccc_land_class, indicator, year, age_range,
       sum(poolvalue) AS pool_tc
FROM pools
JOIN pool_indicator_rules ON pool_id = poolid
JOIN catalogue USING (catalogue)
JOIN placed_locations USING (locationdimid)
WHERE year > 0
GROUP BY ALL
