-- uses: clean_sales
WITH purchases AS (
    SELECT DISTINCT CustomerID, InvoiceDate, min(Model) OVER (PARTITION BY lower(strip_accents(Model))) AS from_model
    FROM clean_sales
    WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND Model IS NOT NULL
)
SELECT from_model, to_model, count(*) AS moves, count(DISTINCT CustomerID) AS customers, avg(days) AS mean_days
FROM (
    SELECT *, lead(from_model) OVER in_order AS to_model, lead(InvoiceDate) OVER in_order - InvoiceDate AS days
    FROM purchases
    WINDOW in_order AS (PARTITION BY CustomerID ORDER BY InvoiceDate, from_model)
)
WHERE to_model IS NOT NULL
GROUP BY ALL
