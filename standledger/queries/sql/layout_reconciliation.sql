-- uses: flat_fluxes=star_to_flat, stock_changes, flat_stock_changes
SELECT indicator, year, count(*) AS states,
       count(*) FILTER (abs(a - b) > 0.001) AS differing_states,
       sum(a) AS star_tc, sum(b) AS flat_tc
FROM (
    SELECT * EXCLUDE (star, flat), coalesce(sum(star), 0) AS a, coalesce(sum(flat), 0) AS b
    FROM (
        SELECT * RENAME (flux_tc AS star) FROM stock_changes
        UNION ALL BY NAME SELECT * RENAME (flux_tc AS flat) FROM flat_stock_changes
    )
    GROUP BY ALL
)
GROUP BY ALL
