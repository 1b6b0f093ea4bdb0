SELECT CAST(4 - bit_count(grouping(department, jurisdiction, neighborhood, offense)) AS INT) AS depth,
    department, jurisdiction, neighborhood, offense,
    CAST(sum(attempted_count) AS BIGINT) AS attempted_count,
    CAST(sum(completed_count) AS BIGINT) AS completed_count,
    CAST(sum(incident_count) AS BIGINT) AS incident_count,
    100 * sum(attempted_count) / nullif(sum(attempted_count + completed_count), 0) AS attempt_rate_pct
FROM incident_counts
GROUP BY ROLLUP (department, jurisdiction, neighborhood, offense)
HAVING count(*) > 0
