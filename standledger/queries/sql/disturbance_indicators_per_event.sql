-- uses: event_fluxes
SELECT * EXCLUDE (disturbancedimid, event_area, carbon), count(*) AS events,
       sum(event_area) AS dist_area, sum(carbon) AS dist_carbon,
       sum(carbon) / nullif(sum(event_area), 0) AS dist_carbon_per_ha
FROM (
    SELECT * EXCLUDE (locationdimid, moduleinfodimid, poolsrcdimid, pooldstdimid, fluxvalue),
           sum(fluxvalue) AS carbon
    FROM event_fluxes GROUP BY ALL
)
GROUP BY ALL
