WITH source AS {{ dated_reports }}, weeks AS (
    SELECT neighborhood, received_date - CAST(days_back AS INT) AS week_start, count(*) AS report_count
    FROM {{ cleaned_source }} CROSS JOIN range(7) AS days (days_back)
    WHERE department = 'MONTEVIDEO'
    GROUP BY ALL
)
SELECT weeks.*, coalesce(earlier.report_count, 0) AS previous_count,
    weeks.report_count >= 10 AND weeks.report_count >= 2 * previous_count AS is_surge
FROM weeks
LEFT JOIN weeks AS earlier ON earlier.neighborhood = weeks.neighborhood AND earlier.week_start = weeks.week_start - 7
