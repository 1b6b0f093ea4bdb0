-- Each event's latest report.
SELECT * FROM incident_feed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, report_id DESC) = 1
