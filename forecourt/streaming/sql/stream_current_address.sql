-- uses: clean_addresses
SELECT CustomerID, ID, Address, City, Province, CreatedAt
FROM clean_addresses
WHERE CustomerID IS NOT NULL AND Address IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY CustomerID ORDER BY CreatedAt DESC, ID DESC, Address DESC, City DESC, Province DESC
) = 1
