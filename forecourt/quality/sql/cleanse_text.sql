-- uses: ruled_addresses
SELECT ID AS id, Address AS address, City AS city, Province AS province FROM ruled_addresses
