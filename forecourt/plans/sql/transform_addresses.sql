-- uses: ruled_addresses, length_limits
SELECT r.*
FROM ruled_addresses r, length_limits
WHERE (
    length(Address) > most['CustomerAddresses.Address']
    OR length(City) > most['CustomerAddresses.City']
    OR length(Province) > most['CustomerAddresses.Province']
) IS NOT TRUE
