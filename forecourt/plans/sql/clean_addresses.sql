-- uses: ruled_addresses
SELECT * FROM ruled_addresses WHERE (length(Address) > 255 OR length(City) > 50 OR length(Province) > 50) IS NOT TRUE
