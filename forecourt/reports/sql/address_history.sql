-- uses: clean_addresses
WITH entries AS (
    SELECT *, [lower(strip_accents(Address)), lower(strip_accents(City)), lower(strip_accents(Province))] AS place
    FROM clean_addresses
    WHERE CustomerID IS NOT NULL AND Address IS NOT NULL AND CreatedAt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY CustomerID, CreatedAt ORDER BY ID DESC, Address DESC, City DESC, Province DESC
    ) = 1
),
openings AS (
    SELECT * FROM entries QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY CustomerID ORDER BY CreatedAt)
)
SELECT
    CustomerID AS customer_id, (row_number() OVER in_order)::INT AS version_no,
    Address AS address, City AS city, Province AS province,
    CreatedAt AS valid_from, lead(CreatedAt) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY CustomerID ORDER BY CreatedAt)
