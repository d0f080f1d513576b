-- uses: clean_sales, clean_services
SELECT
    table_name, period, row_count, early_rows, late_rows,
    lags[(row_count + 1) // 2]::INT AS median_lag,
    lags[(row_count * 95 + 99) // 100]::INT AS p95_lag,
    lags[row_count]::INT AS max_lag
FROM (
    SELECT
        table_name, strftime(day, '%Y-%m') AS period, count(*) AS row_count,
        count(*) FILTER (entered < day) AS early_rows,
        count(*) FILTER (date_trunc('month', entered) > day) AS late_rows,
        list_sort(list(entered - day)) AS lags
    FROM (
        SELECT 'Sales' AS table_name, InvoiceDate AS day, CreatedAt::DATE AS entered FROM clean_sales
        UNION ALL SELECT 'AfterSales', ServiceDate, CreatedAt::DATE FROM clean_services
    )
    WHERE day IS NOT NULL AND entered IS NOT NULL
    GROUP BY ALL
)
