-- uses: ruled_sales, sales_classes
SELECT Period, Class, Model, Total, previous_total
FROM (
    SELECT
        strftime(InvoiceDate, '%Y-%m') AS Period,
        min(Model) AS Model,
        sum(coalesce(Price, if(year(InvoiceDate) = 2024, try_cast(local_digits AS DECIMAL(15, 2)), NULL)))
            ::DECIMAL(38, 6) AS Total,
        sum(Price)::DECIMAL(38, 6) AS previous_total
    FROM ruled_sales
    WHERE fits_standard
    GROUP BY Period, lower(strip_accents(Model))
)
LEFT JOIN sales_classes ON Total BETWEEN low AND coalesce(high, Total)
