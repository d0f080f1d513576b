-- uses: clean_customers, clean_addresses, clean_sales, clean_services
SELECT
    table_name, CustomerID AS customer_id,
    CASE
        WHEN CustomerID IS NULL THEN 'no_id'
        WHEN CustomerID IN (SELECT id FROM customers_raw) THEN 'customer_rejected'
        ELSE 'unknown_customer'
    END AS cause,
    count(*) AS row_count, min(CreatedAt) AS first_seen, max(CreatedAt) AS last_seen
FROM (
    SELECT 'CustomerAddresses' AS table_name, CustomerID, CreatedAt FROM clean_addresses
    UNION ALL SELECT 'Sales', CustomerID, CreatedAt FROM clean_sales
    UNION ALL SELECT 'AfterSales', CustomerID, CreatedAt FROM clean_services
)
WHERE NOT EXISTS (SELECT 1 FROM clean_customers WHERE ID = CustomerID)
GROUP BY table_name, CustomerID
