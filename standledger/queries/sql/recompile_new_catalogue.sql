-- uses: catalogue=timber_catalogue, indicator_totals
SELECT * EXCLUDE (layout) FROM indicator_totals WHERE layout = 'star'
