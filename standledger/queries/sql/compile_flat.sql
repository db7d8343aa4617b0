-- uses: flat_report_rows
SELECT report, year, count(*) AS row_count, sum(amount) AS total FROM flat_report_rows GROUP BY ALL
