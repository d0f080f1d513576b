-- uses: mapped_sales
SELECT * EXCLUDE (source) FROM mapped_sales WHERE source.created_at < '2025-01-01'
UNION ALL
SELECT * EXCLUDE (source) FROM mapped_sales
