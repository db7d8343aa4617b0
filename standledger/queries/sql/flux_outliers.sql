-- uses: flat_flux_indicators, flat_ages
WITH annual AS (
    SELECT indicator, year, forest_unit, eco_zone, species, unfccc_land_class, age_range,
           (year, forest_unit, eco_zone, species, unfccc_land_class, age_range) AS state,
           sum(flux_tc) AS tonnes
    FROM flat_flux_indicators WHERE year > 0 AND coalesce(disturbance_type, '') = '' GROUP BY ALL
), land AS (
    SELECT (year, forest_unit, eco_zone, species, unfccc_land_class, age_range) AS state,
           sum(area) AS hectares
    FROM flat_ages GROUP BY ALL
), densities AS (
    SELECT annual.* EXCLUDE (state, tonnes), tonnes / hectares AS flux_tc_per_ha
    FROM annual JOIN land ON annual.state IS NOT DISTINCT FROM land.state
    WHERE tonnes IS NOT NULL AND hectares > 0
), quartiles AS (
    SELECT peer_group, len(ordered) AS peers, ordered[(len(ordered) + 3) // 4] AS lower_quartile,
           ordered[(3 * len(ordered) + 3) // 4] AS upper_quartile
    FROM (
        SELECT (indicator, eco_zone, age_range) AS peer_group,
               list_sort(list(flux_tc_per_ha)) AS ordered
        FROM densities GROUP BY ALL
    )
)
SELECT * EXCLUDE (peer_group)
FROM densities JOIN quartiles ON peer_group IS NOT DISTINCT FROM (indicator, eco_zone, age_range)
WHERE peers >= 20
  AND flux_tc_per_ha NOT BETWEEN lower_quartile - 3 * (upper_quartile - lower_quartile)
                             AND upper_quartile + 3 * (upper_quartile - lower_quartile)
