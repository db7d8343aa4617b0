-- uses: entries=default_entries, catalogue=default_catalogue, stock_changes
WITH terms(identity, term, on_left, on_right) AS (VALUES
    ('nep', 'NEP', 1, 0), ('nep', 'NPP', 0, 1), ('nep', 'Rh', 0, -1),
    ('nbp', 'NBP', 1, 0), ('nbp', 'NEP', 0, 1), ('nbp', 'Disturbance Losses', 0, -1),
    ('ecosystem', 'Delta Total Ecosystem', 1, 0),
    ('ecosystem', 'Delta Total Biomass', 0, 1), ('ecosystem', 'Delta Total DOM', 0, 1),
    ('gases', 'Total Emissions', 1, 0), ('gases', 'Total CO2 Emissions', 0, 1),
    ('gases', 'Total CO Emissions', 0, 1), ('gases', 'Total CH4 Emissions', 0, 1),
    ('harvest', 'Total Harvest (Biomass + Snags)', 1, 0),
    ('harvest', 'Total Harvest (Biomass)', 0, 1), ('harvest', 'Total Harvest (Snags)', 0, 1)
), accounts AS (
    SELECT year, (forest_unit, eco_zone, species, unfccc_land_class, age_range) AS state,
           map(list(indicator), list(flux_tc)) AS amounts
    FROM stock_changes GROUP BY ALL
), sides AS (
    SELECT identity, year, sum(on_left * coalesce(amounts[term], 0)) AS a,
           sum(on_right * coalesce(amounts[term], 0)) AS b
    FROM accounts, terms GROUP BY identity, year, state
)
SELECT identity, year, count(*) AS states, count(*) FILTER (abs(a - b) > 0.001) AS violations,
       sum(a) AS left_tc, sum(b) AS right_tc
FROM sides GROUP BY ALL
