-- uses: parsed_dates
SELECT service_date, count(*) AS row_count, format_no, parsed
FROM after_sales_raw
LEFT JOIN parsed_dates ON raw = service_date AND format_no <= 9
WHERE service_date IS NOT NULL
GROUP BY ALL
