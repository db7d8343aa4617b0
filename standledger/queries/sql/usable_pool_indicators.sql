-- uses: entries, unique_pool_collections
SELECT i.catalogue, i.name AS indicator, c.name AS collection, c.members,
       row_number() OVER (PARTITION BY i.catalogue ORDER BY i.entry_no)::INTEGER AS indicator_id
FROM entries i
JOIN unique_pool_collections c ON c.catalogue = i.catalogue
  AND lower(c.name) = lower(i.pool_collection)
WHERE i.section = 'pool_indicators'
