-- uses: clean_services
WITH months AS (
    SELECT lower(strip_accents(Vin)) AS vehicle, min(Vin) AS spelling, date_trunc('month', ServiceDate) AS month,
        count(*) AS n
    FROM clean_services
    WHERE Vin IS NOT NULL AND ServiceDate IS NOT NULL AND ServiceType IS NOT NULL
    GROUP BY ALL
)
SELECT
    min(other.spelling) AS vin, strftime(m.month, '%Y-%m') AS period, m.n AS month_count,
    sum(other.n) FILTER (other.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month)::BIGINT AS year_count,
    sum(other.n) FILTER (other.month <= m.month)::BIGINT AS to_date_count,
    CASE WHEN year_count > 10 THEN 'HIGH' WHEN year_count >= 5 THEN 'MED' ELSE 'LOW' END AS year_priority,
    CASE WHEN to_date_count > 10 THEN 'HIGH' WHEN to_date_count >= 5 THEN 'MED' ELSE 'LOW' END AS to_date_priority,
    (to_date_count >= 5 AND to_date_count - m.n < 5) OR (to_date_count > 10 AND to_date_count - m.n <= 10) AS escalated
FROM months m
JOIN months other USING (vehicle)
GROUP BY vehicle, m.month, m.n
