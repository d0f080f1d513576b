-- uses: clean_sales, clean_services, clean_addresses
SELECT
    column_name, spelling, count(*) AS row_count, min(spelling) OVER alike AS shown_as,
    count(*) OVER alike AS spellings, (sum(count(*)) OVER alike)::BIGINT AS group_rows
FROM (
    SELECT 'Model' AS column_name, Model AS spelling FROM clean_sales
    UNION ALL SELECT 'ServiceType', ServiceType FROM clean_services
    UNION ALL SELECT 'City', City FROM clean_addresses
    UNION ALL SELECT 'Province', Province FROM clean_addresses
)
WHERE spelling IS NOT NULL
GROUP BY column_name, spelling
WINDOW alike AS (PARTITION BY column_name, lower(strip_accents(spelling)))
