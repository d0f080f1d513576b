-- uses: clean_sales, sales_classes
SELECT Period, Class, Model, Total
FROM (
    SELECT strftime(InvoiceDate, '%Y-%m') AS Period, min(Model) AS Model, sum(Price)::DECIMAL(38, 6) AS Total
    FROM clean_sales
    GROUP BY Period, lower(strip_accents(Model))
)
LEFT JOIN sales_classes ON Total BETWEEN low AND coalesce(high, Total)
ORDER BY Period NULLS FIRST, Class NULLS FIRST, lower(strip_accents(Model)) NULLS FIRST
