WITH source AS {{ upsert_feed_corrections }}
SELECT * FROM {{ counted_source }}
