-- uses: cleansed_texts, parsed_dates
-- All raw service tickets after their value rules, before any row is rejected.
SELECT
    date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS CreatedAt, customer_id AS CustomerID,
    m.text AS Model, d.parsed::DATE AS ServiceDate, t.text AS ServiceTicket, y.text AS ServiceType, v.text AS Vin,
    r AS source
FROM after_sales_raw r
LEFT JOIN cleansed_texts m ON m.raw = r.model
LEFT JOIN cleansed_texts t ON t.raw = r.service_ticket
LEFT JOIN cleansed_texts y ON y.raw = r.service_type
LEFT JOIN cleansed_texts v ON v.raw = r.vin
LEFT JOIN parsed_dates d ON d.raw = r.service_date
