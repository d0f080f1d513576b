-- uses: clean_sales
WITH priced AS (SELECT *, lower(strip_accents(Model)) AS key
    FROM clean_sales WHERE Model IS NOT NULL AND Price IS NOT NULL)
SELECT Vin, Model, InvoiceDate, Price, median_price, model_sales, if(Price < median_price, 'low', 'high') AS direction
FROM priced
JOIN (
    SELECT key, count(*) AS model_sales, list_sort(list(Price))[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY key
) USING (key)
WHERE Price * 5 < median_price OR Price > median_price * 5
