SELECT * EXCLUDE (age_range, age_range_previous),
       age_range_previous AS pre_dist_age_range, age_range AS post_dist_age_range
FROM raw_fluxes WHERE disturbance_type <> ''
