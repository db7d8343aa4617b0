-- uses: pool_collections, pool_names
SELECT DISTINCT c.catalogue, c.name AS collection, p.id AS pool_id, p.poolname
FROM pool_collections c
JOIN pool_names p ON c.is_any OR list_contains(c.members, p.poolname)
