WITH source AS (SELECT * FROM incidents)
SELECT * EXCLUDE (failed, rule_name) FROM {{ ruled_source }} WHERE NOT starts_with(coalesce(rule_name, ''), 'null_')
