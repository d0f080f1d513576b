-- uses: cleansed_texts, parsed_dates
-- All raw customers after their value rules, before any row is rejected.
SELECT
    date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS CreatedAt,
    d.parsed::DATE AS Dob, id AS ID, n.text AS Name
FROM customers_raw r
LEFT JOIN cleansed_texts n ON n.raw = r.name
LEFT JOIN parsed_dates d ON d.raw = r.dob
