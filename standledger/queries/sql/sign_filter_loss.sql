-- uses: flux_groups
SELECT indicator, year, count(*) FILTER (flux_tc > 0) AS kept_groups,
       count(*) FILTER (coalesce(flux_tc, 0) <= 0) AS dropped_groups,
       sum(if(flux_tc > 0, flux_tc, 0)) AS kept_tc, sum(if(flux_tc < 0, flux_tc, 0)) AS dropped_tc
FROM flux_groups GROUP BY ALL
