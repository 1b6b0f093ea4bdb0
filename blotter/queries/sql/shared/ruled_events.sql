-- One raw row per event id, with the rules that it fails.
WITH source AS {{ dedup_by_key }}
SELECT * FROM {{ ruled_source }}
