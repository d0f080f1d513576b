-- uses: clean_sales, clean_customers
WITH births AS (
    SELECT ID, Dob
    FROM clean_customers
    WHERE Dob IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ID ORDER BY CreatedAt DESC, Dob DESC) = 1
)
SELECT
    min(Model) AS model, if(age BETWEEN 0 AND 109, age // 10 * 10, NULL)::INT AS age_from,
    count(*) AS units, sum(Price) AS total
FROM (
    SELECT *, floor((strftime(InvoiceDate, '%Y%m%d')::INT - strftime(Dob, '%Y%m%d')::INT) / 10000)::INT AS age
    FROM clean_sales
    LEFT JOIN births ON ID = CustomerID
)
GROUP BY lower(strip_accents(Model)), age_from
