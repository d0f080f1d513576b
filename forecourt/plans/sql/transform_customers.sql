-- uses: ruled_customers, length_limits
SELECT r.* FROM ruled_customers r, length_limits WHERE (length(Name) > most['Customers.Name']) IS NOT TRUE
