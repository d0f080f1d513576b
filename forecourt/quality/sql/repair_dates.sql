-- uses: parsed_dates
SELECT
    column_name, raw_value, count(*) AS row_count,
    CASE WHEN format_no <= 9 THEN 'standard' WHEN format_no > 9 THEN 'repaired' ELSE 'unreadable' END AS outcome,
    parsed
FROM (
    SELECT 'dob' AS column_name, dob AS raw_value FROM customers_raw
    UNION ALL SELECT 'invoice_date', invoice_date FROM sales_raw
    UNION ALL SELECT 'service_date', service_date FROM after_sales_raw
)
LEFT JOIN parsed_dates ON raw = raw_value
WHERE raw_value IS NOT NULL
GROUP BY ALL
