-- uses: flat_ages
SELECT layout, classifier, value, position, count(*) AS row_count
FROM (
    SELECT layout, unnest(['forest_unit', 'eco_zone', 'species']) AS classifier,
           unnest([forest_unit, eco_zone, species]) AS value, unnest([1, 2, 3]) AS position
    FROM (
        SELECT 'star' AS layout, forest_unit, eco_zone, species FROM classifiersetdimension
        UNION ALL SELECT 'flat', forest_unit, eco_zone, species FROM flat_ages
    )
)
GROUP BY ALL
