-- uses: flat_error_indicators
SELECT module,
       trim(translate(regexp_replace(string_split(error, chr(10))[1], '[0-9]+', '#', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS pattern,
       count(*) AS row_count, count(DISTINCT forest_unit) AS forest_units,
       min(year) AS first_year, max(year) AS last_year, sum(area) AS area
FROM flat_error_indicators GROUP BY ALL
