-- uses: clean_services
SELECT vin, priority, threshold
FROM (SELECT upper(Vin) AS vin, count(ServiceType) AS services FROM clean_services WHERE Vin IS NOT NULL GROUP BY ALL)
JOIN (VALUES ('MED', 5), ('HIGH', 11)) levels (priority, threshold) ON services >= threshold
