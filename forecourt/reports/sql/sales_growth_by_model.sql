-- uses: sales_mart
WITH months AS (
    SELECT Period, Model, Class, Total::DECIMAL(38, 2) AS Total, (Period || '-01')::DATE AS month,
        lower(strip_accents(Model)) AS key
    FROM sales_mart
    WHERE Period IS NOT NULL AND Model IS NOT NULL
)
SELECT
    m.Period AS period, m.Model AS model, m.Total AS total, m.Class AS sales_class,
    p.Total AS previous_total, p.Class AS previous_class, y.Total AS year_ago_total,
    m.Total::DOUBLE / nullif(p.Total, 0)::DOUBLE AS growth_ratio,
    sum(m.Total) OVER (PARTITION BY m.key, year(m.month) ORDER BY m.month) AS ytd_total
FROM months m
LEFT JOIN months p ON p.key = m.key AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.key = m.key AND y.month = m.month - INTERVAL 1 YEAR
