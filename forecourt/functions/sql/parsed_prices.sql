-- Every price text as plain decimal text, read with a decimal point and with a decimal comma.
SELECT
    raw,
    if(regexp_full_match(dotted, '\d+\.?\d*|\.\d+'), dotted, NULL) AS digits,
    if(regexp_full_match(commas, '\d+,?\d*|,\d+'), replace(commas, ',', '.'), NULL) AS local_digits
FROM (
    SELECT DISTINCT
        price AS raw,
        regexp_replace(price, '[^0-9.]', '', 'g') AS dotted,
        regexp_replace(price, '[^0-9,]', '', 'g') AS commas
    FROM sales_raw
)
