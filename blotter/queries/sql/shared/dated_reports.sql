-- Each report once, with its UTC date.
SELECT DISTINCT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_date FROM incident_feed
