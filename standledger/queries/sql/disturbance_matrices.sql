-- uses: disturbance_fluxes
SELECT *, flux_tc / nullif(sum(flux_tc) OVER source, 0) AS share
FROM (
    SELECT disturbance_code, disturbance_type, from_pool, to_pool, sum(flux_tc) AS flux_tc
    FROM disturbance_fluxes GROUP BY ALL
)
WINDOW source AS (PARTITION BY disturbance_code, disturbance_type, from_pool)
