-- uses: catalogue, pool_names, pool_indicator_rules, labelled_locations, placed_locations
-- uses: earlier_states, batch_events, batch_flux_groups, batch_flux_aggregates
-- uses: batch_stock_changes
WITH places AS (
    SELECT locationdimid, batch, year, (forest_unit, eco_zone, species) AS stratum,
           unfccc_land_class AS land, age_range,
           sum(own_area) OVER (PARTITION BY batch, forest_unit, eco_zone, species, year,
                               unfccc_land_class, age_class_start, age_class_end) AS stand_area
    FROM placed_locations
), moved AS (
    SELECT batch, 'v_flux_indicators' AS report, indicator, year, tonnes AS amount
    FROM batch_flux_groups WHERE tonnes > 0
    UNION ALL SELECT batch, 'v_flux_indicator_aggregates', collection, year, flux_tc
    FROM batch_flux_aggregates
    UNION ALL SELECT batch, 'v_stock_change_indicators', indicator, year, flux_tc
    FROM batch_stock_changes
), ages AS (
    SELECT batch, year, sum(area) AS amount
    FROM agearea JOIN places USING (locationdimid)
    WHERE year > 0
      AND ageclassdimid IN (SELECT id FROM smalldimensions WHERE source_table = 'ageclassdimension')
    GROUP BY batch, year, stratum, land, age_range
), years AS (
    SELECT DISTINCT batch, year,
           unnest(['v_flux_indicators', 'v_flux_indicator_aggregates',
                   'v_stock_change_indicators']) AS report
    FROM ages
), changes AS (
    SELECT disturbancedimid, event_location, event_batch, event_area, age_range_previous,
           (forest_unit_previous, eco_zone_previous, species_previous, unfccc_land_class_previous,
            disturbance_code, disturbance_type) AS change
    FROM batch_events JOIN earlier_states USING (previouslocationdimid)
    WHERE previous_batch IS NOT DISTINCT FROM event_batch
), disturbed AS (
    SELECT *, (year, stratum, land, age_range, change, age_range_previous) AS labels
    FROM fluxes JOIN places USING (locationdimid) JOIN changes USING (disturbancedimid)
    WHERE year > 0 AND batch IS NOT DISTINCT FROM event_batch
), failures AS (
    SELECT listed.batch, year, stratum, module, error, stand_area
    FROM (
        SELECT * FROM (SELECT DISTINCT jobid AS batch FROM classifiersetdimension),
                      (SELECT id, module, error FROM smalldimensions
                       WHERE source_table = 'errordimension')
    ) listed
    LEFT JOIN (
        SELECT locationdimid, errordimid, batch
        FROM locationerrordimension JOIN labelled_locations USING (locationdimid)
        WHERE set_id IS NOT NULL
    ) link ON link.errordimid = listed.id AND link.batch IS NOT DISTINCT FROM listed.batch
    LEFT JOIN places USING (locationdimid)
), report_rows AS (
    SELECT batch, report, amount FROM moved
    UNION ALL
    SELECT y.batch, y.report || '_density', coalesce(sum(amount), 0)
    FROM years y
    LEFT JOIN moved m ON m.report = y.report AND m.year = y.year
      AND m.batch IS NOT DISTINCT FROM y.batch
    GROUP BY y.batch, y.report, y.year, m.indicator
    UNION ALL
    SELECT batch, 'v_pool_indicators', sum(poolvalue)
    FROM pools JOIN pool_indicator_rules ON pool_id = poolid JOIN catalogue USING (catalogue)
    JOIN places USING (locationdimid)
    WHERE year > 0 GROUP BY batch, indicator, year, stratum, land, age_range
    UNION ALL
    SELECT batch, 'v_age_indicators', amount FROM ages
    UNION ALL
    SELECT batch, 'v_error_indicators', sum(stand_area) FROM failures
    GROUP BY batch, year, stratum, module, error
    UNION ALL
    SELECT batch, 'v_disturbance_indicators', sum(fluxvalue) FROM disturbed GROUP BY batch, labels
    UNION ALL
    SELECT batch, 'v_disturbance_fluxes', sum(fluxvalue)
    FROM disturbed JOIN pool_names a ON a.id = poolsrcdimid JOIN pool_names b ON b.id = pooldstdimid
    GROUP BY batch, labels, a.poolname, b.poolname
    UNION ALL
    SELECT batch, 'v_total_disturbed_areas', sum(event_area)
    FROM changes JOIN places ON locationdimid = event_location
    GROUP BY batch, year, stratum, land, change
)
SELECT batch, report, count(*) AS row_count, sum(amount) AS total FROM report_rows GROUP BY ALL
