-- uses: clean_services, clean_sales
SELECT
    ServiceTicket, Vin, ServiceDate, CustomerID, sale_date, owner_id,
    (ServiceDate - sale_date)::INT AS days_owned, CustomerID = owner_id AS by_owner
FROM clean_services
ASOF LEFT JOIN (
    SELECT lower(strip_accents(Vin)) AS vehicle, InvoiceDate AS sale_date, max(CustomerID) AS owner_id
    FROM clean_sales
    WHERE InvoiceDate IS NOT NULL
    GROUP BY ALL
) ON lower(strip_accents(Vin)) = vehicle AND ServiceDate >= sale_date
