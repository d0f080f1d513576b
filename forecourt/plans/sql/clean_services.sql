-- uses: ruled_services
SELECT * EXCLUDE (source)
FROM ruled_services
WHERE (length(Vin) > 255 OR greatest(length(Model), length(ServiceTicket), length(ServiceType)) > 50) IS NOT TRUE
