-- uses: catalogue=wildcard_catalogue, indicator_totals
SELECT * RENAME (total AS flux_tc) FROM indicator_totals
WHERE report IN ('v_flux_indicators', 'v_stock_change_indicators')
