-- uses: entries=default_entries, catalogue=default_catalogue, stock_change_density
SELECT * FROM stock_change_density WHERE indicator = 'NBP'
