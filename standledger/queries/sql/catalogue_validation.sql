-- uses: entries, pool_collections, pool_names
WITH named_collections AS (
    SELECT catalogue, section, name, unnest([from_collection, to_collection]) AS target
    FROM entries WHERE section = 'fluxes'
    UNION
    SELECT catalogue, section, name, pool_collection FROM entries WHERE section = 'pool_indicators'
), members AS (
    SELECT catalogue, section, name, unnest(members) AS target FROM entries
), terms AS (
    SELECT catalogue, section, name, unnest(terms) AS term FROM entries
    WHERE section = 'stock_changes'
)
SELECT catalogue, section, name, 'unknown_change_type' AS problem, change_type AS target
FROM entries
WHERE section = 'fluxes'
  AND coalesce(lower(change_type), '') NOT IN ('annual process', 'disturbance', 'combined')
UNION
SELECT n.catalogue, n.section, n.name,
       if(count(c.name) = 0, 'unknown_collection', 'ambiguous_collection'), n.target
FROM named_collections n
LEFT JOIN pool_collections c ON c.catalogue = n.catalogue AND lower(c.name) = lower(n.target)
GROUP BY n.catalogue, n.section, n.name, n.target HAVING count(c.name) <> 1
UNION
SELECT m.catalogue, m.section, m.name, 'unknown_flux', m.target
FROM members m
ANTI JOIN entries e ON e.catalogue = m.catalogue AND e.section = 'fluxes' AND e.name = m.target
WHERE m.section = 'flux_collections'
UNION
SELECT t.catalogue, t.section, t.name, 'unknown_flux_collection', t.term.collection
FROM terms t
ANTI JOIN entries e
  ON e.catalogue = t.catalogue AND e.section = 'flux_collections' AND e.name = t.term.collection
UNION
SELECT catalogue, section, name, 'unknown_sign', term.sign
FROM terms WHERE coalesce(term.sign, '') NOT IN ('+', '-')
UNION
SELECT m.catalogue, m.section, m.name, 'absent_pool', m.target
FROM members m ANTI JOIN pool_names p ON p.poolname = m.target
WHERE m.section = 'pool_collections'
