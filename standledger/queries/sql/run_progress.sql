SELECT forest_unit, count(DISTINCT year) FILTER (source_table = 'raw_ages') AS years_done,
       max(year) FILTER (source_table = 'raw_ages') AS last_year,
       coalesce(sum(area) FILTER (source_table = 'raw_ages'), 0) AS simulated_area,
       coalesce(sum(area) FILTER (source_table = 'raw_disturbances'), 0) AS disturbed_area,
       coalesce(sum(area) FILTER (source_table = 'raw_errors'), 0) AS failed_area,
       count(*) FILTER (source_table = 'raw_errors') AS error_rows
FROM raw_areas
WHERE year > 0 AND source_table IN ('raw_ages', 'raw_disturbances', 'raw_errors')
GROUP BY ALL
