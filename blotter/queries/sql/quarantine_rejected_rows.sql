WITH source AS (WITH source AS (SELECT * FROM incidents) SELECT * FROM {{ ranked_source }})
SELECT CASE WHEN copy_no > 1 THEN 'duplicate' ELSE rule_name END AS rule_name, * EXCLUDE (copy_no, failed, rule_name)
FROM {{ ruled_source }} AS ruled
WHERE copy_no > 1 OR ruled.rule_name IS NOT NULL
