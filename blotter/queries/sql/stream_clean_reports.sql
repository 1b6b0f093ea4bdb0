WITH source AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM incident_feed)
SELECT * FROM {{ cleaned_source }}
