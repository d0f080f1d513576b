-- uses: clean_services
SELECT DISTINCT * FROM clean_services
