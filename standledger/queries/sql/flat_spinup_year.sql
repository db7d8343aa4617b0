-- uses: flat_ages
SELECT coalesce(min(year) - 1, 0) AS spinup_year FROM flat_ages WHERE year > 0
