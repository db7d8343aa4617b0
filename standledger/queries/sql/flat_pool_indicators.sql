-- uses: catalogue, usable_pool_indicators, flat_spinup_year
SELECT * REPLACE (if(year <= 0, (SELECT spinup_year FROM flat_spinup_year), year) AS year)
FROM (
    SELECT indicator, year, forest_unit, eco_zone, species, unfccc_land_class, age_range,
           sum(pool_tc) AS pool_tc
    FROM raw_pools
    JOIN (SELECT * FROM usable_pool_indicators JOIN catalogue USING (catalogue))
      ON list_contains(members, pool)
    GROUP BY ALL
)
