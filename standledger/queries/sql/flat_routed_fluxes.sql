-- uses: catalogue, usable_fluxes, flat_fluxes
SELECT rule.indicator, flux.*
FROM flat_fluxes flux
JOIN (SELECT * FROM usable_fluxes JOIN catalogue USING (catalogue)) rule
  ON (source_is_any OR list_contains(source_members, 'Any')
      OR list_contains(source_members, from_pool))
 AND (sink_is_any OR list_contains(sink_members, 'Any') OR list_contains(sink_members, to_pool))
 AND change_type IN ('combined',
                     if(coalesce(disturbance_type, '') = '', 'annual process', 'disturbance'))
