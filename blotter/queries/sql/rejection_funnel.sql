SELECT step, rule_name, count(removed.rule_name) AS rows_removed
FROM {{ rules }} LEFT JOIN {{ quarantine_rejected_rows }} AS removed USING (rule_name)
GROUP BY step, rule_name
