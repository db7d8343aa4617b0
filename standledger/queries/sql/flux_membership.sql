-- uses: entries, usable_fluxes
SELECT c.catalogue, c.name AS collection, f.indicator, c.flux_indicator_collection_id,
       f.flux_indicator_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY catalogue ORDER BY entry_no)::INTEGER
                  AS flux_indicator_collection_id
    FROM entries WHERE section = 'flux_collections'
) c
JOIN usable_fluxes f ON f.catalogue = c.catalogue AND list_contains(c.members, f.indicator)
