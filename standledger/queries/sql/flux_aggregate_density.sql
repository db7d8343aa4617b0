-- uses: report=flux_aggregates, yearly_density
SELECT * FROM yearly_density ORDER BY indicator NULLS FIRST, year
