-- uses: pool_collections
SELECT * FROM pool_collections QUALIFY count(*) OVER (PARTITION BY catalogue, lower(name)) = 1
