-- uses: ruled_customers
SELECT * FROM ruled_customers WHERE (length(Name) > 255) IS NOT TRUE
