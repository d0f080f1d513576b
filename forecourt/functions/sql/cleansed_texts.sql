-- Every text of the raw tables, stripped and cleansed.
SELECT
    raw,
    regexp_replace(raw, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS stripped,
    CASE
        WHEN stripped IN ('_', '`') OR NOT regexp_full_match(stripped, '[[:punct:]]?|<null>|None|null|Null')
        THEN stripped
    END AS text
FROM (
    SELECT unnest([name, dob]) AS raw FROM customers_raw
    UNION SELECT unnest([address, city, province]) FROM customer_addresses
    UNION SELECT unnest([vin, model, invoice_date, price]) FROM sales_raw
    UNION SELECT unnest([service_ticket, vin, model, service_date, service_type]) FROM after_sales_raw
)
