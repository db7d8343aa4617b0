-- uses: error_links
SELECT year, forest_unit, eco_zone, species, module, error,
       count(locationdimid) AS locations, sum(own_area) AS area
FROM (SELECT DISTINCT * FROM error_links) GROUP BY ALL
