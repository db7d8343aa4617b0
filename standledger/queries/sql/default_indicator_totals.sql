-- uses: entries=default_entries, catalogue=default_catalogue, indicator_totals
SELECT * FROM indicator_totals
