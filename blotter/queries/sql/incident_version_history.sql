WITH reports AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        [offense, event_year, month_name, weekday_name, event_hour, department, jurisdiction, neighborhood,
            attempted, robbery_victim, theft_victim, note] AS record
    FROM incident_feed
    WHERE NOT list_contains({{ markers }}, upper(trim(event_id, ' ')))
), openings AS (
    SELECT * FROM reports
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY event_id ORDER BY received_at, report_id)
)
SELECT event_id, CAST(row_number() OVER along AS INT) AS version_no, report_id,
    received_at AS valid_from, lead(received_at) OVER along AS valid_to,
    * EXCLUDE (event_id, report_id, received_at, record)
FROM openings
WINDOW along AS (PARTITION BY event_id ORDER BY received_at, report_id)
