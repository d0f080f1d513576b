-- uses: ruled_sales, length_limits
SELECT
    date_trunc('second', parsed + INTERVAL 500 MILLISECOND) AS InvoicedAt,
    source.invoice_date AS InvoiceText,
    NULL::TINYINT AS IsVoid,
    Model AS ModelShort,
    digits::DOUBLE::FLOAT AS PriceFloat,
    source.price AS PriceText,
    try_cast(try_cast(digits AS DECIMAL(38, 0)) AS INT) AS PriceWhole,
    Vin
FROM ruled_sales, length_limits
WHERE (digits IS NULL OR PriceWhole IS NOT NULL) AND (
    length(Model) > most['SalesArchive.ModelShort']
    OR length(Vin) > most['SalesArchive.Vin']
    OR greatest(length(InvoiceText), length(PriceText)) > 255
) IS NOT TRUE
