-- uses: clean_services
SELECT *, 1 AS versions FROM clean_services WHERE ServiceTicket IS NULL
UNION ALL
SELECT *, count(*) OVER (PARTITION BY lower(strip_accents(ServiceTicket)))
FROM clean_services
WHERE ServiceTicket IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lower(strip_accents(ServiceTicket))
    ORDER BY CreatedAt DESC, ServiceDate DESC, ServiceType DESC, Vin DESC, Model DESC, CustomerID DESC,
        ServiceTicket DESC
) = 1
