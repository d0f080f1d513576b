-- uses: clean_customers, clean_addresses, clean_sales, clean_services
SELECT table_name, min(key) AS key_text, key_date, count(*) AS row_count, count(DISTINCT version) AS distinct_rows
FROM (
    SELECT 'Customers' AS table_name, ID::VARCHAR AS key, NULL::DATE AS key_date, json_array(Dob, Name) AS version
    FROM clean_customers
    UNION ALL
    SELECT 'CustomerAddresses', ID::VARCHAR, NULL, json_array(Address, City, CustomerID, Province) FROM clean_addresses
    UNION ALL
    SELECT 'Sales', Vin, InvoiceDate, json_array(CustomerID, Model, Price, Vin)
    FROM clean_sales WHERE InvoiceDate IS NOT NULL
    UNION ALL
    SELECT 'AfterSales', ServiceTicket, NULL,
        json_array(CustomerID, Model, ServiceDate, ServiceTicket, ServiceType, Vin)
    FROM clean_services
)
WHERE key IS NOT NULL
GROUP BY table_name, lower(strip_accents(key)), key_date
HAVING count(*) > 1
