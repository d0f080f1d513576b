-- uses: clean_sales, sales_mart
SELECT sales_mart.*, outcome, previous_total
FROM sales_mart
JOIN (
    SELECT
        strftime(InvoiceDate, '%Y-%m') AS month,
        min(Model) AS spelling,
        CASE WHEN bool_and(earlier) THEN 'untouched' WHEN bool_or(earlier) THEN 'restated' ELSE 'new' END AS outcome,
        sum(Price) FILTER (earlier)::DECIMAL(38, 6) AS previous_total
    FROM (SELECT *, (CreatedAt < '2025-07-01') IS TRUE AS earlier FROM clean_sales)
    GROUP BY month, lower(strip_accents(Model))
) ON month IS NOT DISTINCT FROM Period AND spelling IS NOT DISTINCT FROM Model
