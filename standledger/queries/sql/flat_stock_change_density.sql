-- uses: report=flat_stock_changes, age_indicators=simulated_flat_ages, yearly_density
SELECT * FROM yearly_density ORDER BY indicator NULLS FIRST, year
