-- uses: flat_disturbances
SELECT * EXCLUDE (age_range, age_range_previous, area), sum(area) AS dist_area
FROM flat_disturbances GROUP BY ALL
