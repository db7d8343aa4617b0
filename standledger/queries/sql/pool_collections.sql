-- uses: entries
SELECT catalogue, name, members, false AS is_any FROM entries WHERE section = 'pool_collections'
UNION ALL
SELECT DISTINCT catalogue, 'Any', []::VARCHAR[], true FROM entries
