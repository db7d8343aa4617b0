SELECT 'landscape' AS catalogue
