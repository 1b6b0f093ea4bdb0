WITH charged AS (
    SELECT CASE WHEN 'null_jurisdiction' NOT IN failed THEN upper(trim(jurisdiction, ' ')) END AS jurisdiction,
        rule_name, step, count(*) AS n
    FROM {{ ruled_events }} LEFT JOIN {{ rules }} USING (rule_name)
    GROUP BY ALL
)
SELECT jurisdiction, CAST(sum(n) AS BIGINT) AS row_count,
    CAST(coalesce(sum(n) FILTER (rule_name IS NOT NULL), 0) AS BIGINT) AS rejected_count,
    100 * rejected_count / row_count AS rejected_pct,
    first(rule_name ORDER BY n DESC, step) FILTER (rule_name IS NOT NULL) AS top_rule
FROM charged
GROUP BY jurisdiction
