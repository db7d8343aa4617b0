-- uses: entries, unique_pool_collections
SELECT f.catalogue, f.name AS indicator, lower(f.change_type) AS change_type,
       source.name AS source, source.members AS source_members, source.is_any AS source_is_any,
       sink.name AS sink, sink.members AS sink_members, sink.is_any AS sink_is_any,
       row_number() OVER (PARTITION BY f.catalogue ORDER BY f.entry_no)::INTEGER
           AS flux_indicator_id
FROM entries f
JOIN unique_pool_collections source
  ON source.catalogue = f.catalogue AND lower(source.name) = lower(f.from_collection)
JOIN unique_pool_collections sink
  ON sink.catalogue = f.catalogue AND lower(sink.name) = lower(f.to_collection)
WHERE f.section = 'fluxes' AND lower(f.change_type) IN ('annual process', 'disturbance', 'combined')
