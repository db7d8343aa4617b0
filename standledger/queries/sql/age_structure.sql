-- uses: age_indicators
WITH classes AS (
    SELECT year, eco_zone, age_range, regexp_extract(age_range, '^-?[0-9]+')::INTEGER AS start_age,
           coalesce(sum(area), 0) AS area
    FROM age_indicators WHERE age_range <> 'N/A' GROUP BY ALL
)
SELECT a.*, a.area / nullif(sum(b.area), 0) AS share,
       sum(b.area) FILTER (b.start_age >= a.start_age) / nullif(sum(b.area), 0) AS share_at_or_above
FROM classes a JOIN classes b ON b.year = a.year AND b.eco_zone IS NOT DISTINCT FROM a.eco_zone
GROUP BY a.year, a.eco_zone, a.age_range, a.start_age, a.area
