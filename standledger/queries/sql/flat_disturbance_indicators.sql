-- uses: flat_disturbances
WITH records AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (area))) AS labels FROM flat_disturbances
), carbon AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE (from_pool, to_pool, flux_tc))) AS labels,
           sum(flux_tc) AS tonnes
    FROM raw_fluxes WHERE disturbance_type <> '' GROUP BY ALL
)
SELECT records.* EXCLUDE (age_range, age_range_previous, area, labels),
       age_range_previous AS pre_dist_age_range, age_range AS post_dist_age_range,
       area AS dist_area, tonnes AS dist_carbon, tonnes / nullif(area, 0) AS dist_carbon_per_ha
FROM records JOIN carbon ON records.labels IS NOT DISTINCT FROM carbon.labels
WHERE age_range IS NOT NULL AND age_range_previous IS NOT NULL
