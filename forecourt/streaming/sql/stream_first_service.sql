-- uses: clean_sales, clean_services
SELECT
    upper(s.Vin) AS vin, InvoiceDate AS invoice_date, min(ServiceDate) AS first_service,
    (first_service - InvoiceDate)::INT AS days_to_service
FROM clean_sales s
LEFT JOIN clean_services v ON upper(v.Vin) = upper(s.Vin) AND ServiceDate BETWEEN InvoiceDate AND InvoiceDate + 90
WHERE s.Vin IS NOT NULL AND InvoiceDate IS NOT NULL
GROUP BY upper(s.Vin), InvoiceDate
