-- uses: ruled_customers, ruled_addresses, ruled_sales, ruled_services, length_limits
-- Each source row lists its columns that can fail as (name, text after the rule, in range, raw value).
WITH checks (source_object, destination_object, candidates) AS (
    SELECT 'customers_raw', 'Customers', [('Name', n.text, true, name)]
    FROM customers_raw JOIN cleansed_texts n ON n.raw = name
    UNION ALL
    SELECT 'customer_addresses', 'CustomerAddresses',
        [('Address', a.text, true, address), ('City', c.text, true, city), ('Province', p.text, true, province)]
    FROM customer_addresses
    LEFT JOIN cleansed_texts a ON a.raw = address
    LEFT JOIN cleansed_texts c ON c.raw = city
    LEFT JOIN cleansed_texts p ON p.raw = province
    UNION ALL
    SELECT 'sales_raw', 'Sales',
        [('Model', Model, true, source.model), ('Price', NULL, price_fits, source.price),
            ('Vin', Vin, true, source.vin)]
    FROM ruled_sales
    UNION ALL
    SELECT 'sales_raw', 'VehicleEvents', [('Amount', NULL, price_fits, source.price), ('Vin', Vin, true, source.vin)]
    FROM ruled_sales
    UNION ALL
    SELECT 'sales_raw', 'SalesArchive', [
        ('InvoiceText', source.invoice_date, true, source.invoice_date),
        ('ModelShort', Model, true, source.model),
        ('PriceFloat', NULL, digits::DOUBLE < 3.4028235e38, source.price),
        ('PriceText', source.price, true, source.price),
        ('PriceWhole', NULL, digits::DOUBLE < 2147483647.5, source.price),
        ('Vin', Vin, true, source.vin)
    ]
    FROM ruled_sales
    UNION ALL
    SELECT 'after_sales_raw', 'AfterSales', [
        ('Model', Model, true, source.model),
        ('ServiceTicket', ServiceTicket, true, source.service_ticket),
        ('ServiceType', ServiceType, true, source.service_type),
        ('Vin', Vin, true, source.vin)
    ]
    FROM ruled_services
    UNION ALL
    SELECT 'after_sales_raw', 'VehicleEvents',
        [('Detail', ServiceType, true, source.service_type), ('Vin', Vin, true, source.vin)]
    FROM ruled_services
    UNION ALL
    SELECT 'after_sales_raw', 'ServiceVins',
        [('ServiceTicket', ServiceTicket, true, source.service_ticket), ('Vin', Vin, true, source.vin)]
    FROM ruled_services
),
faults AS (
    SELECT *, list_filter(candidates, lambda c: NOT c[3]
        OR length(c[2]) > most[destination_object || '.' || c[1]]) AS unfit
    FROM checks, length_limits
)
SELECT
    source_object, destination_object, unfit[1][1] AS destination_column,
    if(unfit[1][3], 'too_long', 'out_of_range') AS reason, unfit[1][4] AS raw_value
FROM faults
WHERE len(unfit) > 0
