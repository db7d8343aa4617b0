SELECT 'timber' AS catalogue
