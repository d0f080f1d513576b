-- uses: mapped_services
SELECT
    * EXCLUDE (source),
    CASE WHEN source.created_at < '2025-01-01' THEN 1 WHEN source.created_at < '2025-12-01' THEN 2 ELSE 3 END AS load_no
FROM mapped_services
