-- uses: clean_sales, address_history
SELECT
    year(InvoiceDate)::INT AS sale_year, min(province) AS province, min(city) AS city,
    count(*) AS units, count(DISTINCT CustomerID) AS buyers, sum(Price) AS total
FROM clean_sales
LEFT JOIN address_history ON customer_id = CustomerID
    AND (version_no = 1 OR valid_from::DATE <= InvoiceDate)
    AND (valid_to::DATE <= InvoiceDate) IS NOT TRUE
GROUP BY sale_year, lower(strip_accents(province)), lower(strip_accents(city))
