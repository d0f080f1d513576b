-- uses: sales_mart
SELECT
    Period AS period, Model AS model, Total::DECIMAL(38, 2) AS total,
    rank() OVER (PARTITION BY Period ORDER BY Total DESC)::INT AS sales_rank,
    Total::DOUBLE / nullif(month_total, 0)::DOUBLE AS share
FROM (SELECT *, sum(Total) OVER (PARTITION BY Period) AS month_total FROM sales_mart)
WHERE Period IS NOT NULL AND Model IS NOT NULL AND Total IS NOT NULL
QUALIFY sales_rank <= 5
