-- uses: cleansed_texts
-- All raw addresses after their value rules, before any row is rejected.
SELECT
    a.text AS Address, c.text AS City, date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS CreatedAt,
    customer_id AS CustomerID, id AS ID, p.text AS Province
FROM customer_addresses r
LEFT JOIN cleansed_texts a ON a.raw = r.address
LEFT JOIN cleansed_texts c ON c.raw = r.city
LEFT JOIN cleansed_texts p ON p.raw = r.province
