-- uses: entries, flux_routes, pool_names
SELECT *
FROM (
    SELECT * FROM (SELECT DISTINCT catalogue FROM entries), (
        SELECT poolsrcdimid AS from_pool_id, pooldstdimid AS to_pool_id,
               disturbancedimid IS NOT NULL AS is_disturbance,
               source.poolname AS from_pool, sink.poolname AS to_pool,
               count(*) AS row_count, sum(fluxvalue) AS flux_tc
        FROM fluxes
        LEFT JOIN pool_names source ON source.id = poolsrcdimid
        LEFT JOIN pool_names sink ON sink.id = pooldstdimid
        GROUP BY ALL
    )
)
ANTI JOIN flux_routes USING (catalogue, from_pool_id, to_pool_id, is_disturbance)
