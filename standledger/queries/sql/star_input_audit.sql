WITH keys(table_name, column_name, target) AS (VALUES
    ('locationdimension', 'classifiersetdimid', 'classifiersetdimension'),
    ('locationdimension', 'datedimid', 'datedimension'),
    ('locationdimension', 'landclassdimid', 'landclassdimension'),
    ('locationdimension', 'ageclassdimid', 'ageclassdimension'),
    ('disturbancedimension', 'locationdimid', 'locationdimension'),
    ('disturbancedimension', 'previouslocationdimid', 'locationdimension'),
    ('disturbancedimension', 'disturbancetypedimid', 'disturbancetypedimension'),
    ('fluxes', 'locationdimid', 'locationdimension'),
    ('fluxes', 'disturbancedimid', 'disturbancedimension'),
    ('fluxes', 'poolsrcdimid', 'pooldimension'),
    ('fluxes', 'pooldstdimid', 'pooldimension'),
    ('pools', 'locationdimid', 'locationdimension'),
    ('pools', 'poolid', 'pooldimension'),
    ('agearea', 'locationdimid', 'locationdimension'),
    ('agearea', 'ageclassdimid', 'ageclassdimension'),
    ('locationerrordimension', 'locationdimid', 'locationdimension'),
    ('locationerrordimension', 'errordimid', 'errordimension')
), ids AS (
    SELECT source_table AS target, id FROM smalldimensions
    UNION ALL SELECT 'classifiersetdimension', id FROM classifiersetdimension
    UNION ALL SELECT 'locationdimension', id FROM locationdimension
    UNION ALL SELECT 'disturbancedimension', id FROM disturbancedimension
), stacked AS (
    SELECT 'locationdimension' AS table_name, COLUMNS('.id$') FROM locationdimension
    UNION ALL BY NAME SELECT 'disturbancedimension' AS table_name, COLUMNS('.id$')
    FROM disturbancedimension
    UNION ALL BY NAME SELECT 'fluxes' AS table_name, COLUMNS('.id$') FROM fluxes
    UNION ALL BY NAME SELECT 'pools' AS table_name, COLUMNS('.id$') FROM pools
    UNION ALL BY NAME SELECT 'agearea' AS table_name, COLUMNS('.id$') FROM agearea
    UNION ALL BY NAME SELECT 'locationerrordimension' AS table_name, COLUMNS('.id$')
    FROM locationerrordimension
), cells AS (
    SELECT *, 1 AS cell FROM stacked
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('id$')))
)
SELECT table_name, column_name, count(cell) AS row_count, count(cell) - count(value) AS null_rows,
       count(value) FILTER (id IS NULL) AS dangling_rows,
       count(DISTINCT value) FILTER (id IS NULL) AS dangling_ids
FROM keys
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN ids ON ids.target = keys.target AND id = value
GROUP BY ALL
