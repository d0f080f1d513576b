-- uses: clean_services
WITH visits AS (
    SELECT
        lower(strip_accents(Vin)) AS vehicle, min(Vin) AS spelling, ServiceDate AS visit_date, count(*) AS service_rows,
        (ServiceDate - lag(ServiceDate) OVER (PARTITION BY vehicle ORDER BY ServiceDate))::INT AS gap_days
    FROM clean_services
    WHERE Vin IS NOT NULL AND ServiceDate IS NOT NULL
    GROUP BY vehicle, ServiceDate
),
numbered AS (
    SELECT
        min(spelling) OVER (PARTITION BY vehicle) AS vin, visit_date, service_rows,
        (row_number() OVER in_order)::INT AS visit_no, gap_days,
        (count(*) FILTER (gap_days IS NULL OR gap_days > 14) OVER in_order)::INT AS episode_no
    FROM visits
    WINDOW in_order AS (PARTITION BY vehicle ORDER BY visit_date)
)
SELECT *, min(visit_date) OVER (PARTITION BY vin, episode_no) AS episode_start FROM numbered
