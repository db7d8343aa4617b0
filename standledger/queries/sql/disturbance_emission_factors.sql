-- uses: flat_table_rows
SELECT *, emitted_tc / nullif(dist_area, 0) AS emitted_tc_per_ha,
       harvested_tc / nullif(dist_area, 0) AS harvested_tc_per_ha
FROM (
    SELECT disturbance_type, eco_zone, age_range_previous AS pre_dist_age_range,
           coalesce(sum(amount) FILTER (table_name = 'raw_disturbances'), 0) AS dist_area,
           coalesce(sum(amount) FILTER (to_pool IN ('CO2', 'CH4', 'CO')), 0) AS emitted_tc,
           coalesce(sum(amount) FILTER (to_pool = 'Products'), 0) AS harvested_tc
    FROM flat_table_rows WHERE year > 0 AND disturbance_type <> ''
    GROUP BY ALL HAVING bool_or(table_name = 'raw_disturbances')
)
