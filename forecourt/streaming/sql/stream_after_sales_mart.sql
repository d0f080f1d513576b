-- uses: after_sales_mart
SELECT * FROM after_sales_mart
