-- uses: labelled_locations
SELECT table_name,
       CASE WHEN place.locationdimid IS NULL THEN 'no_location'
            WHEN set_id IS NULL THEN 'no_classifier_set'
            WHEN year IS NULL THEN 'no_year'
            WHEN land_class IS NULL THEN 'no_land_class'
            WHEN age_class_start IS NULL OR age_class_end IS NULL THEN 'no_age_class'
            ELSE 'placed' END AS status,
       count(*) AS row_count, sum(value) AS amount
FROM (
    SELECT 'fluxes' AS table_name, locationdimid, fluxvalue AS value FROM fluxes
    UNION ALL SELECT 'pools', locationdimid, poolvalue FROM pools
    UNION ALL SELECT 'agearea', locationdimid, area FROM agearea
    UNION ALL SELECT 'disturbancedimension', locationdimid, area FROM disturbancedimension
) fact
LEFT JOIN labelled_locations place ON place.locationdimid = fact.locationdimid
GROUP BY ALL
