-- uses: usable_fluxes, pool_membership
SELECT f.catalogue, f.indicator, a.pool_id AS from_pool_id, b.pool_id AS to_pool_id,
       cause.is_disturbance, f.flux_indicator_id
FROM usable_fluxes f
JOIN pool_membership a ON a.catalogue = f.catalogue AND a.collection = f.source
JOIN pool_membership b ON b.catalogue = f.catalogue AND b.collection = f.sink
JOIN (VALUES ('annual process', false), ('disturbance', true),
             ('combined', false), ('combined', true))
  AS cause(change_type, is_disturbance) USING (change_type)
