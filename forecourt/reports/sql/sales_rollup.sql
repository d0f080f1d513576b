-- uses: clean_sales
SELECT
    grain,
    CASE
        WHEN grain LIKE 'month%' THEN strftime(InvoiceDate, '%Y-%m')
        WHEN grain LIKE 'year%' THEN strftime(InvoiceDate, '%Y')
    END AS period,
    if(grain LIKE '%model', shown, NULL) AS model,
    count(*) AS units, count(Price) AS priced_units, sum(Price) AS total
FROM
    (SELECT InvoiceDate, Price, min(Model) OVER (PARTITION BY lower(strip_accents(Model))) AS shown FROM clean_sales),
    (SELECT unnest(['month_model', 'month', 'year_model', 'year', 'model', 'all']) AS grain)
GROUP BY ALL
