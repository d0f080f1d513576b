-- uses: after_sales_states
SELECT
    Period,
    arg_max(Vin, is_current) AS Vin,
    arg_max(CustomerName, is_current) AS CustomerName,
    arg_max(Address, is_current) AS Address,
    CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_current) THEN 'insert' ELSE 'delete' END AS change_type,
    max(CountService) FILTER (NOT is_current) AS old_count,
    max(Priority) FILTER (NOT is_current) AS old_priority,
    max(CountService) FILTER (is_current) AS new_count,
    max(Priority) FILTER (is_current) AS new_priority
FROM after_sales_states
GROUP BY Period, lower(strip_accents(Vin)), lower(strip_accents(CustomerName)), lower(strip_accents(Address))
HAVING old_count IS DISTINCT FROM new_count
