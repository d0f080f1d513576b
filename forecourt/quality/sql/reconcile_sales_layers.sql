-- uses: ruled_sales, sales_mart
WITH raw AS (
    SELECT
        strftime(InvoiceDate, '%Y-%m') AS period, fits_standard AS loaded, Price,
        row_number() OVER (PARTITION BY fits_standard, CreatedAt, CustomerID, InvoiceDate, Model, Price,
            Vin) > 1 AS repeated
    FROM ruled_sales
),
mart AS (SELECT Period AS month, sum(Total) AS total FROM sales_mart GROUP BY ALL)
SELECT
    period,
    count(*) AS raw_rows,
    count(*) FILTER (NOT loaded) AS rejected_rows,
    count(*) FILTER (loaded) AS loaded_rows,
    count(*) FILTER (loaded AND Price IS NULL) AS unpriced_rows,
    count(*) FILTER (loaded AND repeated) AS repeat_rows,
    coalesce(sum(Price) FILTER (loaded), 0) AS clean_total,
    coalesce(any_value(total), 0)::DECIMAL(38, 2) AS mart_total,
    coalesce(sum(Price) FILTER (loaded AND repeated), 0) AS repeat_total,
    raw_rows = rejected_rows + loaded_rows AND clean_total = mart_total AS balanced
FROM raw
LEFT JOIN mart ON month IS NOT DISTINCT FROM period
GROUP BY period
