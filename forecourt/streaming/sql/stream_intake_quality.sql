-- uses: ruled_sales
SELECT
    source.created_at::DATE AS entry_day,
    count(*) AS row_count,
    count(source.invoice_date) - count(parsed) AS bad_dates,
    count(source.price) - count(digits) AS bad_prices,
    count(*) FILTER (NOT fits_standard) AS rejected_rows
FROM ruled_sales
GROUP BY ALL
