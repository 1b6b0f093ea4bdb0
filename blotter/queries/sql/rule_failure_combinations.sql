SELECT CASE WHEN failed = [] THEN 'none' ELSE array_to_string(failed, ',') END AS failed_rules,
    CAST(len(failed) AS INT) AS rule_count, count(*) AS row_count
FROM {{ ruled_events }}
GROUP BY failed
