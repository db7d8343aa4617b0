-- uses: event_fluxes, pool_names
SELECT flux.* EXCLUDE (locationdimid, moduleinfodimid, disturbancedimid, event_area,
                       poolsrcdimid, pooldstdimid, fluxvalue),
       source.poolname AS from_pool, sink.poolname AS to_pool, sum(fluxvalue) AS flux_tc
FROM event_fluxes flux
JOIN pool_names source ON source.id = poolsrcdimid
JOIN pool_names sink ON sink.id = pooldstdimid
GROUP BY ALL
