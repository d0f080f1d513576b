WITH source_columns AS (
    SELECT 'customers_raw' AS source_object, column_name FROM (DESCRIBE customers_raw)
    UNION ALL SELECT 'customer_addresses', column_name FROM (DESCRIBE customer_addresses)
    UNION ALL SELECT 'sales_raw', column_name FROM (DESCRIBE sales_raw)
    UNION ALL SELECT 'after_sales_raw', column_name FROM (DESCRIBE after_sales_raw)
)
SELECT
    m.source_object, destination_object, destination_column,
    row_number() OVER (PARTITION BY m.source_object, destination_object ORDER BY lower(destination_column))::INT
        AS column_no,
    CASE
        WHEN declared = 'varchar' THEN 'varchar(' || coalesce(max_length, 255) || ')'
        WHEN declared IN ('int', 'bigint', 'float', 'date', 'datetime') THEN declared
        WHEN declared = 'decimal' THEN 'decimal(15,2)'
        WHEN declared IN ('boolean', 'bit') THEN 'tinyint'
        ELSE 'varchar(255)'
    END AS stored_type,
    CASE
        WHEN named IN ('standardize_date', 'standardize_price') THEN named
        WHEN declared = 'varchar' THEN 'cleanse'
        ELSE 'none'
    END AS applied_rule,
    CASE
        WHEN column_name IS NULL THEN if(applied_rule = 'none', 'loads_null', 'missing_source')
        WHEN named NOT IN ('', 'standardize_date', 'standardize_price') THEN 'unknown_rule'
    END AS finding
FROM (SELECT *, lower(destination_type) AS declared, trim(custom_function) AS named FROM column_mapping) m
LEFT JOIN source_columns s ON s.source_object = m.source_object AND column_name = source_column
