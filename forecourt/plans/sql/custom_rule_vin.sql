-- uses: ruled_services, length_limits
SELECT ServiceTicket, if(length(bare) = 17 AND bare <> repeat(bare[1], 17), bare, NULL) AS Vin
FROM (SELECT *, upper(regexp_replace(source.vin, '[^A-Za-z0-9]', '', 'g')) AS bare FROM ruled_services), length_limits
WHERE (length(ServiceTicket) > most['ServiceVins.ServiceTicket']) IS NOT TRUE
