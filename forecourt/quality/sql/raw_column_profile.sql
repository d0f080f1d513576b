-- uses: cleansed_texts
WITH raw_rows AS (
    SELECT 'customers_raw' AS table_name, to_json(t) AS raw_row FROM customers_raw t
    UNION ALL SELECT 'customer_addresses', to_json(t) FROM customer_addresses t
    UNION ALL SELECT 'sales_raw', to_json(t) FROM sales_raw t
    UNION ALL SELECT 'after_sales_raw', to_json(t) FROM after_sales_raw t
),
cells AS (
    SELECT *, raw_row ->> column_name AS cell, column_name NOT IN ('id', 'customer_id', 'created_at') AS is_text
    FROM (SELECT *, unnest(json_keys(raw_row)) AS column_name FROM raw_rows)
)
SELECT
    table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(is_text, count(cell) - count(text), NULL) AS junk_count,
    if(is_text, count(*) FILTER (stripped <> cell), NULL) AS padded_count,
    if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM cells
LEFT JOIN cleansed_texts ON raw = cell
GROUP BY table_name, column_name, is_text
