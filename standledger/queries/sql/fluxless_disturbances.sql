-- uses: placed_events
SELECT year, disturbance_code, disturbance_type, count(*) AS events,
       coalesce(sum(event_area), 0) AS dist_area, count(*) FILTER (fluxless) AS fluxless_events,
       coalesce(sum(event_area) FILTER (fluxless), 0) AS fluxless_area
FROM (
    SELECT *, NOT EXISTS (FROM fluxes f WHERE f.disturbancedimid = e.disturbancedimid) AS fluxless
    FROM placed_events e
)
GROUP BY ALL
