-- uses: entries
WITH listed AS (
    SELECT catalogue, name AS indicator, unnest(terms) AS term,
           generate_subscripts(terms, 1) AS place
    FROM entries WHERE section = 'stock_changes'
), kept AS (
    SELECT t.catalogue, t.indicator, c.name AS collection, if(t.term.sign = '+', 1, -1) AS add_sub,
           t.place
    FROM listed t
    JOIN entries c
      ON c.catalogue = t.catalogue AND c.section = 'flux_collections' AND c.name = t.term.collection
    WHERE t.term.sign IN ('+', '-')
)
SELECT DISTINCT catalogue, 'star' AS layout, indicator, collection, add_sub FROM kept
UNION ALL
SELECT catalogue, 'flat', indicator, collection, arg_min(add_sub, place) FROM kept GROUP BY ALL
