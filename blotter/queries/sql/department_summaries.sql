WITH places AS (
    SELECT department, list(neighborhood ORDER BY n DESC, neighborhood) AS names, list(n ORDER BY n DESC) AS totals
    FROM (SELECT department, neighborhood, sum(incident_count) AS n FROM incident_counts GROUP BY ALL) GROUP BY ALL
), offenses AS (
    SELECT department, first(offense ORDER BY n DESC, offense) AS top_offense
    FROM (SELECT department, offense, sum(incident_count) AS n FROM incident_counts GROUP BY ALL) GROUP BY ALL
), years AS (
    SELECT department, first(event_year ORDER BY n DESC, event_year) AS busiest_year
    FROM (SELECT department, event_year, sum(incident_count) AS n FROM incident_counts GROUP BY ALL) GROUP BY ALL
), whole AS (
    SELECT department, sum(incident_count) AS n, sum(attempted_count) AS attempts,
        sum(attempted_count + completed_count) AS cases
    FROM incident_counts GROUP BY ALL
)
SELECT whole.department, CAST(n AS BIGINT) AS incident_count, 100 * n / nullif(sum(n) OVER (), 0) AS share_pct,
    len(names) AS neighborhood_count, names[1] AS top_neighborhood, top_offense, busiest_year,
    100 * list_sum(totals[:3]) / nullif(n, 0) AS top3_share_pct, 100 * attempts / nullif(cases, 0) AS attempt_rate_pct
FROM whole
JOIN places ON whole.department IS NOT DISTINCT FROM places.department
JOIN offenses ON whole.department IS NOT DISTINCT FROM offenses.department
JOIN years ON whole.department IS NOT DISTINCT FROM years.department
