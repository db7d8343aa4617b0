-- uses: catalogue, flux_routes
SELECT flux_indicator_id, indicator, locationdimid, disturbancedimid, fluxvalue
FROM fluxes
JOIN (SELECT * FROM flux_routes JOIN catalogue USING (catalogue))
  ON from_pool_id = poolsrcdimid AND to_pool_id = pooldstdimid
 AND is_disturbance = (disturbancedimid IS NOT NULL)
