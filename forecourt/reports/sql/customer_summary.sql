-- uses: clean_customers, clean_addresses, clean_sales, clean_services
WITH events AS (
    SELECT CustomerID, Vin, InvoiceDate AS day FROM clean_sales
    UNION ALL SELECT CustomerID, Vin, ServiceDate FROM clean_services
)
SELECT
    customer_id, name,
    (SELECT count(DISTINCT lower(strip_accents(Address)))
        FROM clean_addresses WHERE CustomerID = customer_id) AS addresses,
    (SELECT count(*) FROM clean_sales WHERE CustomerID = customer_id) AS purchases,
    (SELECT coalesce(sum(Price), 0) FROM clean_sales WHERE CustomerID = customer_id) AS spent,
    (SELECT count(ServiceType) FROM clean_services WHERE CustomerID = customer_id) AS services,
    (SELECT count(DISTINCT lower(strip_accents(Vin))) FROM events WHERE CustomerID = customer_id) AS vehicles,
    (SELECT max(day) FROM events WHERE CustomerID = customer_id) AS last_activity
FROM (
    SELECT ID AS customer_id, first(Name ORDER BY CreatedAt DESC, Name DESC) AS name
    FROM clean_customers
    WHERE ID IS NOT NULL
    GROUP BY ID
)
