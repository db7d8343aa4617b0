-- uses: placed_locations, pool_names
WITH yearly AS (
    SELECT batch, pool_id, year, sum(stock) AS stock,
           coalesce(sum(gain), 0) AS inflow_tc, coalesce(sum(loss), 0) AS outflow_tc
    FROM (
        SELECT locationdimid, poolid AS pool_id, coalesce(poolvalue, 0) AS stock FROM pools
        UNION ALL BY NAME SELECT locationdimid, pooldstdimid AS pool_id, fluxvalue AS gain
        FROM fluxes
        UNION ALL BY NAME SELECT locationdimid, poolsrcdimid AS pool_id, fluxvalue AS loss
        FROM fluxes
    )
    JOIN placed_locations USING (locationdimid)
    WHERE year > 0 AND pool_id IN (SELECT id FROM pool_names)
    GROUP BY ALL
)
SELECT b.batch, b.pool_id, b.year, b.stock - a.stock AS stock_change_tc, b.inflow_tc, b.outflow_tc,
       abs(b.stock - a.stock - (b.inflow_tc - b.outflow_tc)) <= 0.001 AS balanced
FROM yearly a
JOIN yearly b ON b.batch IS NOT DISTINCT FROM a.batch AND b.pool_id = a.pool_id
  AND b.year = a.year + 1
WHERE a.stock IS NOT NULL AND b.stock IS NOT NULL
