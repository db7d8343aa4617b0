SELECT 'wildcard' AS catalogue
