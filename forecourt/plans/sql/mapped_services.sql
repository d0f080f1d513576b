-- uses: ruled_services, length_limits
-- The tickets that the mapping accepts into AfterSales, each with its source row.
SELECT r.*
FROM ruled_services r, length_limits
WHERE (
    length(Vin) > most['AfterSales.Vin']
    OR length(Model) > most['AfterSales.Model']
    OR length(ServiceTicket) > most['AfterSales.ServiceTicket']
    OR length(ServiceType) > most['AfterSales.ServiceType']
) IS NOT TRUE
