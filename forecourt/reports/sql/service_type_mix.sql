-- uses: clean_services
SELECT
    service_year, model, service_type, count(*) AS services, count(DISTINCT vehicle) AS vehicles,
    count(*) / sum(count(*)) OVER (PARTITION BY service_year, model) AS share
FROM (
    SELECT
        year(ServiceDate)::INT AS service_year,
        min(Model) OVER (PARTITION BY lower(strip_accents(Model))) AS model,
        min(ServiceType) OVER (PARTITION BY lower(strip_accents(ServiceType))) AS service_type,
        lower(strip_accents(Vin)) AS vehicle
    FROM clean_services
)
GROUP BY service_year, model, service_type
