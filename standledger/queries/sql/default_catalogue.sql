SELECT 'default' AS catalogue
