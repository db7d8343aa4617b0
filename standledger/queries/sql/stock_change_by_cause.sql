-- uses: catalogue, flux_indicators, flux_membership, stock_change_terms
SELECT term.indicator, year, disturbance_code, disturbance_type, sum(flux_tc * add_sub) AS flux_tc
FROM flux_indicators
JOIN flux_membership USING (indicator)
JOIN catalogue USING (catalogue)
JOIN stock_change_terms term USING (catalogue, collection)
WHERE layout = 'star'
GROUP BY ALL
