-- uses: ruled_sales
SELECT CreatedAt, CustomerID, InvoiceDate, Model, Price, Vin FROM ruled_sales WHERE fits_standard
