-- uses: usable_pool_indicators, pool_membership
SELECT catalogue, indicator, pool_id, indicator_id, poolname
FROM usable_pool_indicators JOIN pool_membership USING (catalogue, collection)
