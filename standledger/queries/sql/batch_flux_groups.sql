-- uses: routed_fluxes, placed_locations, batch_events
SELECT batch, flux_indicator_id, forest_unit, eco_zone, species, unfccc_land_class, indicator, year,
       disturbance_code, disturbance_type, age_range, sum(fluxvalue) AS tonnes
FROM routed_fluxes flux
JOIN placed_locations USING (locationdimid)
LEFT JOIN batch_events event
  ON event.disturbancedimid = flux.disturbancedimid AND event_batch IS NOT DISTINCT FROM batch
GROUP BY ALL
