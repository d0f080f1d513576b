-- uses: transform_customers, transform_addresses, transform_sales, transform_after_sales
-- uses: transform_two_sources, transform_typed_columns
WITH service_vins AS (
    SELECT ServiceTicket, Vin
    FROM ruled_services, length_limits
    WHERE (length(ServiceTicket) > most['ServiceVins.ServiceTicket']
        OR length(Vin) > most['ServiceVins.Vin']) IS NOT TRUE
),
stored AS (
    SELECT 'Customers' AS destination_object, to_json(t) AS stored_row FROM transform_customers t
    UNION ALL SELECT 'CustomerAddresses', to_json(t) FROM transform_addresses t
    UNION ALL SELECT 'Sales', to_json(t) FROM transform_sales t
    UNION ALL SELECT 'AfterSales', to_json(t) FROM transform_after_sales t
    UNION ALL SELECT 'VehicleEvents', to_json(t) FROM transform_two_sources t
    UNION ALL SELECT 'SalesArchive', to_json(t) FROM transform_typed_columns t
    UNION ALL SELECT 'ServiceVins', to_json(t) FROM service_vins t
),
offered AS (
    SELECT destination_object, sum(source_rows) AS source_rows
    FROM (SELECT DISTINCT source_object, destination_object FROM column_mapping)
    JOIN (
        SELECT 'customers_raw' AS source_object, count(*) AS source_rows FROM customers_raw
        UNION ALL SELECT 'customer_addresses', count(*) FROM customer_addresses
        UNION ALL SELECT 'sales_raw', count(*) FROM sales_raw
        UNION ALL SELECT 'after_sales_raw', count(*) FROM after_sales_raw
    ) USING (source_object)
    GROUP BY ALL
)
SELECT
    destination_object, destination_column, count(stored_row) AS rows_loaded,
    (any_value(source_rows) - rows_loaded)::BIGINT AS rows_rejected,
    count(stored_row ->> destination_column) AS non_null_count
FROM (SELECT DISTINCT destination_object, destination_column FROM column_mapping)
JOIN offered USING (destination_object)
LEFT JOIN stored USING (destination_object)
GROUP BY destination_object, destination_column
