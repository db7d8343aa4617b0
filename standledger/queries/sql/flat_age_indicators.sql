-- uses: flat_ages, flat_spinup_year
SELECT * REPLACE (if(year <= 0, (SELECT spinup_year FROM flat_spinup_year), year) AS year)
FROM flat_ages
