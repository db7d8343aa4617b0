-- uses: report=flux_indicators, age_indicators
SELECT indicator, year, coalesce(tonnes, 0) AS flux_tc,
       coalesce(tonnes / nullif(hectares, 0), 0) AS flux_tc_per_ha
FROM (SELECT year, sum(area) AS hectares FROM age_indicators GROUP BY ALL)
LEFT JOIN (SELECT indicator, year, sum(flux_tc) AS tonnes FROM report GROUP BY ALL) USING (year)
