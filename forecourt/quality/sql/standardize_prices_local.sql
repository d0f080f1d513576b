-- uses: parsed_prices
SELECT
    price, count(*) AS row_count, local_digits::DOUBLE AS local_amount, digits::DOUBLE AS default_amount,
    CASE
        WHEN local_amount = default_amount THEN 'same'
        WHEN local_amount <> default_amount THEN 'conflict'
        WHEN local_amount IS NOT NULL THEN 'local_only'
        WHEN default_amount IS NOT NULL THEN 'default_only'
        ELSE 'neither'
    END AS outcome
FROM sales_raw
JOIN parsed_prices ON raw = price
GROUP BY price, digits, local_digits
