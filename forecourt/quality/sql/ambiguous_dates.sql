-- uses: parsed_dates
SELECT
    vin, invoice_date, created_at,
    parsed::DATE AS day_first,
    make_date(year(parsed), day(parsed), month(parsed)) AS month_first,
    CASE
        WHEN created_at IS NULL THEN 'unknown'
        WHEN abs(month_first - created_at::DATE) < abs(day_first - created_at::DATE) THEN 'month_first'
        ELSE 'day_first'
    END AS likelier
FROM sales_raw
JOIN parsed_dates ON raw = invoice_date
WHERE format_no IN (4, 8) AND day(parsed) <= 12 AND day(parsed) <> month(parsed)
