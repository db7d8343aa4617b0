-- uses: star_report_rows
SELECT report, year, count(*) AS row_count, sum(amount) AS total FROM star_report_rows GROUP BY ALL
