-- uses: cleansed_texts, parsed_dates, parsed_prices
-- All raw invoices after their value rules, before any row is rejected.
SELECT
    date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS CreatedAt, customer_id AS CustomerID,
    d.parsed::DATE AS InvoiceDate, m.text AS Model, try_cast(p.digits AS DECIMAL(15, 2)) AS Price, v.text AS Vin,
    r AS source, d.parsed, p.digits, p.local_digits,
    p.digits IS NULL OR try_cast(p.digits AS DECIMAL(15, 2)) IS NOT NULL AS price_fits,
    price_fits AND coalesce(length(m.text), 0) <= 50 AND coalesce(length(v.text), 0) <= 255 AS fits_standard
FROM sales_raw r
LEFT JOIN cleansed_texts m ON m.raw = r.model
LEFT JOIN cleansed_texts v ON v.raw = r.vin
LEFT JOIN parsed_dates d ON d.raw = r.invoice_date
LEFT JOIN parsed_prices p ON p.raw = r.price
