-- uses: flat_table_rows
SELECT table_name, year, count(*) AS row_count,
       count(*) - count(DISTINCT (labels, amount)) AS repeated_rows,
       count(*) - count(DISTINCT labels) AS repeated_keys,
       count(*) - count(amount) AS null_amounts,
       count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) FILTER (NOT has_land) AS landless_rows
FROM (
    SELECT table_name, year, amount, struct_pack(*COLUMNS(* EXCLUDE (amount))) AS labels,
           bool_or(table_name = 'raw_ages')
               OVER (PARTITION BY year, forest_unit, eco_zone, species) AS has_land
    FROM flat_table_rows
)
GROUP BY ALL
