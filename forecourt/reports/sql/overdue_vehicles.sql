-- uses: clean_services, address_history
SELECT vehicles.*, address, city
FROM (
    SELECT
        min(Vin) AS vin, count(DISTINCT ServiceDate)::INT AS visits, max(ServiceDate) AS last_visit,
        (last_visit - min(ServiceDate)) / (visits - 1) AS mean_gap_days,
        (DATE '2026-01-01' - last_visit)::INT AS days_since,
        first(CustomerID ORDER BY ServiceDate DESC, CustomerID DESC) AS customer_id
    FROM clean_services
    WHERE Vin IS NOT NULL AND ServiceDate < '2026-01-01'
    GROUP BY lower(strip_accents(Vin))
) vehicles
LEFT JOIN address_history h ON h.customer_id = vehicles.customer_id AND valid_to IS NULL
WHERE visits >= 3 AND days_since > 2 * mean_gap_days
