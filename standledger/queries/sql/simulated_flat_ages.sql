-- uses: flat_ages
SELECT * FROM flat_ages WHERE year > 0
