-- uses: ruled_sales, length_limits
-- The invoices that the mapping accepts into Sales, each with its source row.
SELECT CreatedAt, CustomerID, InvoiceDate, Model, Price, Vin, source
FROM ruled_sales, length_limits
WHERE price_fits AND (length(Model) > most['Sales.Model'] OR length(Vin) > most['Sales.Vin']) IS NOT TRUE
