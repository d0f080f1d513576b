SELECT
    file_name, delivered_at,
    first(file_name) OVER copies AS first_file_name,
    first(delivered_at) OVER copies AS first_delivered_at,
    count(*) OVER (PARTITION BY kind, content) AS deliveries
FROM (
    SELECT 'workbook' AS kind, file_name, delivered_at, file_bytes AS content FROM workbook_files
    UNION ALL SELECT 'addresses', file_name, delivered_at, encode(file_text) FROM address_files
)
WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY kind, content ORDER BY delivered_at, file_name)
QUALIFY row_number() OVER copies > 1
