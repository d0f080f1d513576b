-- uses: transform_sales
SELECT * FROM transform_sales
