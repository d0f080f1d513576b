-- uses: clean_services, clean_customers
SELECT
    min(Vin) AS Vin, count(ServiceType)::INT AS CountService,
    CASE WHEN CountService > 10 THEN 'HIGH' WHEN CountService >= 5 THEN 'MED' ELSE 'LOW' END AS Priority,
    count(*) FILTER (ServiceType IS NULL) AS untyped_rows,
    min(ServiceDate) AS first_service, max(ServiceDate) AS last_service, count(ID) > 0 AS in_report
FROM clean_services
LEFT JOIN (SELECT DISTINCT ID FROM clean_customers) ON ID = CustomerID
WHERE Vin IS NOT NULL
GROUP BY lower(strip_accents(Vin))
