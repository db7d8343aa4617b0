-- uses: flat_ages, flat_disturbances
WITH land AS (
    SELECT *, (forest_unit, eco_zone, species) AS stratum FROM flat_ages WHERE year > 0
), moves AS (
    SELECT year, area, (forest_unit, eco_zone, species) AS target,
           (forest_unit_previous, eco_zone_previous, species_previous) AS origin
    FROM flat_disturbances WHERE target IS DISTINCT FROM origin
), cases AS (
    SELECT DISTINCT later.year, forest_unit, eco_zone, species, stratum
    FROM (SELECT year FROM land INTERSECT SELECT year + 1 FROM land) later
    JOIN land ON land.year IN (later.year, later.year - 1)
)
SELECT *, abs(area_after - (area_before + area_in - area_out)) <= 0.001 AS balanced
FROM (
    SELECT c.* EXCLUDE (stratum),
        (SELECT coalesce(sum(area), 0) FROM land l
         WHERE l.year = c.year - 1 AND l.stratum IS NOT DISTINCT FROM c.stratum) AS area_before,
        (SELECT coalesce(sum(area), 0) FROM land l
         WHERE l.year = c.year AND l.stratum IS NOT DISTINCT FROM c.stratum) AS area_after,
        (SELECT coalesce(sum(area), 0) FROM moves m
         WHERE m.year = c.year AND m.target IS NOT DISTINCT FROM c.stratum) AS area_in,
        (SELECT coalesce(sum(area), 0) FROM moves m
         WHERE m.year = c.year AND m.origin IS NOT DISTINCT FROM c.stratum) AS area_out
    FROM cases c
)
