-- uses: clean_customers, clean_addresses, clean_services
-- The after-sales mart over all rows (is_current) and over the rows entered before December 2025.
WITH states AS (SELECT unnest([true, false]) AS is_current),
c AS (SELECT DISTINCT is_current, ID, Name FROM clean_customers, states WHERE is_current OR CreatedAt < '2025-12-01'),
a AS (
    SELECT DISTINCT is_current, CustomerID, Address
    FROM clean_addresses, states
    WHERE is_current OR CreatedAt < '2025-12-01'
),
s AS (SELECT * FROM clean_services, states WHERE is_current OR CreatedAt < '2025-12-01'),
counts AS (SELECT is_current, lower(strip_accents(Vin)) AS vehicle, count(ServiceType) AS typed FROM s GROUP BY ALL)
SELECT
    c.is_current,
    coalesce(strftime(ServiceDate, '%Y-%m'), 'N/A') AS Period,
    min(Vin) AS Vin,
    min(Name) AS CustomerName,
    min(Address) AS Address,
    coalesce(any_value(typed), 0)::INT AS CountService,
    CASE WHEN CountService > 10 THEN 'HIGH' WHEN CountService >= 5 THEN 'MED' ELSE 'LOW' END AS Priority
FROM c
LEFT JOIN a ON a.CustomerID = c.ID AND a.is_current = c.is_current
LEFT JOIN s ON s.CustomerID = c.ID AND s.is_current = c.is_current
LEFT JOIN counts ON vehicle = lower(strip_accents(Vin)) AND counts.is_current = c.is_current
GROUP BY c.is_current, Period, lower(strip_accents(Vin)), lower(strip_accents(Name)), lower(strip_accents(Address))
