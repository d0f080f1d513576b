-- uses: ruled_sales, ruled_services, length_limits
SELECT events.*
FROM (
    SELECT Price AS Amount, CustomerID, NULL AS Detail, InvoiceDate AS EventDate, Vin FROM ruled_sales WHERE price_fits
    UNION ALL
    SELECT NULL, CustomerID, ServiceType, ServiceDate, Vin FROM ruled_services
) events, length_limits
WHERE (length(Detail) > most['VehicleEvents.Detail'] OR length(Vin) > most['VehicleEvents.Vin']) IS NOT TRUE
