WITH source AS {{ dedup_by_key }}
SELECT * FROM {{ cleaned_source }}
