-- uses: cleansed_texts
-- Every date text of the raw tables, with the first of the sixteen formats that reads it.
WITH texts AS (
    SELECT raw, trim(regexp_replace(regexp_replace(stripped, '^[A-Za-z]+', ''), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS t
    FROM cleansed_texts
    WHERE raw IN (
        SELECT dob FROM customers_raw
        UNION SELECT invoice_date FROM sales_raw
        UNION SELECT service_date FROM after_sales_raw
    )
),
shaped AS (
    SELECT *, regexp_matches(t, '^\d{4}') AS year_first, regexp_matches(t, '^\d\d?\D\w+\D\d{4}( |$)') AS year_last
    FROM texts
),
attempts AS (
    SELECT raw, unnest(range(1, 17)) AS format_no, unnest([
        if(year_first AND regexp_matches(t, '\.\d{1,6}$'), try_strptime(t, '%Y-%m-%d %H:%M:%S.%f'), NULL),
        if(year_first, try_strptime(t, '%Y-%m-%d %H:%M:%S'), NULL),
        if(year_last, try_strptime(t, '%d.%m.%Y %H:%M:%S'), NULL),
        if(year_last, try_strptime(t, '%d/%m/%Y %H:%M:%S'), NULL),
        if(year_last, try_strptime(t, '%m/%d/%Y %H:%M:%S'), NULL),
        if(year_last, try_strptime(t, '%d.%m.%Y'), NULL),
        if(year_first, try_strptime(t, '%Y-%m-%d'), NULL),
        if(year_last, try_strptime(t, '%d/%m/%Y'), NULL),
        if(year_last, try_strptime(t, '%m/%d/%Y'), NULL),
        if(year_first, try_strptime(t, '%Y/%m/%d'), NULL),
        if(year_last, try_strptime(t, '%m-%d-%Y'), NULL),
        if(year_last, try_strptime(t, '%d-%m-%Y'), NULL),
        if(year_first, try_strptime(t, '%Y-%m-%dT%H:%M:%S'), NULL),
        if(regexp_full_match(t, '\d{8}'), try_strptime(t, '%Y%m%d'), NULL),
        if(year_last, try_strptime(t, '%d %b %Y'), NULL),
        if(year_last, try_strptime(t, '%d %B %Y'), NULL)
    ]) AS parsed
    FROM shaped
)
SELECT raw, min(format_no)::INT AS format_no, arg_min(parsed, format_no) AS parsed
FROM attempts
WHERE year(parsed) >= 1
GROUP BY raw
