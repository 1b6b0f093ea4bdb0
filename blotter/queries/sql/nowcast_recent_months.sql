WITH source AS (
    SELECT * FROM {{ dated_reports }} AS reports
    WHERE NOT EXISTS (SELECT 1 FROM incidents WHERE incidents.event_id IS NOT DISTINCT FROM reports.event_id)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, report_id) = 1
), events AS (
    SELECT neighborhood, month_no, month(received_date) - month_no AS delay
    FROM {{ cleaned_source }} JOIN {{ months }} USING (month_name)
    WHERE department = 'MONTEVIDEO' AND event_year = 2025 AND year(received_date) = 2025 AND delay >= 0
), steps AS (
    SELECT d, coalesce(count(*) FILTER (delay <= d) / nullif(count(*) FILTER (delay < d), 0), 1) AS factor
    FROM range(1, 12) AS delays (d) LEFT JOIN events ON month_no <= 12 - d
    GROUP BY d
), grown AS (
    SELECT neighborhood, month_no, count(*) AS reported_count,
        (SELECT coalesce(product(factor), 1) FROM steps WHERE d > 12 - month_no) AS growth_factor
    FROM events
    GROUP BY neighborhood, month_no
)
SELECT neighborhood, make_date(2025, month_no, 1) AS month_start, reported_count, growth_factor,
    reported_count * growth_factor AS estimated_count
FROM grown
