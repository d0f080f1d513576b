-- uses: clean_addresses
WITH placed AS (
    SELECT *, lower(strip_accents(City)) AS town,
        min(Province) OVER (PARTITION BY lower(strip_accents(Province))) AS region
    FROM clean_addresses
    WHERE City IS NOT NULL AND Province IS NOT NULL
)
SELECT ID, CustomerID, City, Province, usual_province, usual_rows, city_rows
FROM placed
JOIN (
    SELECT
        town, region AS usual_province, count(*) AS usual_rows,
        (sum(count(*)) OVER (PARTITION BY town))::BIGINT AS city_rows
    FROM placed
    GROUP BY town, region
) USING (town)
WHERE usual_rows >= 0.8 * city_rows AND region <> usual_province
