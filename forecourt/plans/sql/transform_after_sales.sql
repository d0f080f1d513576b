-- uses: mapped_services
SELECT * EXCLUDE (source) FROM mapped_services
