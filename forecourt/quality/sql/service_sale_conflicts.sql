-- uses: clean_sales, clean_services
SELECT
    min(Vin) AS vin, count(*) AS service_rows, coalesce(any_value(sold), 0) AS sale_rows,
    count(*) FILTER (ServiceDate < first_sale) AS before_sale,
    count(*) FILTER (NOT list_contains(models, lower(strip_accents(Model)))) AS other_model
FROM clean_services
LEFT JOIN (
    SELECT
        lower(strip_accents(Vin)) AS vehicle, count(*) AS sold, min(InvoiceDate) AS first_sale,
        list(lower(strip_accents(Model))) FILTER (Model IS NOT NULL) AS models
    FROM clean_sales
    GROUP BY ALL
) ON vehicle = lower(strip_accents(Vin))
WHERE Vin IS NOT NULL
GROUP BY lower(strip_accents(Vin))
HAVING sale_rows = 0 OR before_sale > 0 OR other_model > 0
