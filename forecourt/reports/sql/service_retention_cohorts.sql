-- uses: clean_services, clean_sales
WITH vehicles AS (
    SELECT lower(strip_accents(Vin)) AS vehicle, min(InvoiceDate) AS start,
        strftime(min(InvoiceDate), '%Y-%m') AS cohort
    FROM clean_sales
    WHERE Vin IS NOT NULL AND InvoiceDate IS NOT NULL
    GROUP BY vehicle
)
SELECT
    cohort, ((ServiceDate - start) // 365 + 1)::INT AS year_no, cohort_vehicles,
    count(DISTINCT vehicle) AS serviced_vehicles, serviced_vehicles / cohort_vehicles AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_vehicles FROM vehicles)
JOIN clean_services ON lower(strip_accents(Vin)) = vehicle AND ServiceDate >= start
GROUP BY cohort, year_no, cohort_vehicles
