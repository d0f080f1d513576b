-- uses: parsed_prices
SELECT price, count(*) AS row_count, digits::DOUBLE AS amount
FROM sales_raw
JOIN parsed_prices ON raw = price
GROUP BY ALL
