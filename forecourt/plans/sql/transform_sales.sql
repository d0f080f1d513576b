-- uses: mapped_sales
SELECT * EXCLUDE (source) FROM mapped_sales
