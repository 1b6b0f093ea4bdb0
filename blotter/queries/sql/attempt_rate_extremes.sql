SELECT first(neighborhood ORDER BY attempt_rate_pct DESC, rank) AS best_neighborhood,
    max(attempt_rate_pct) AS best_rate_pct,
    first(neighborhood ORDER BY attempt_rate_pct, rank) AS worst_neighborhood, min(attempt_rate_pct) AS worst_rate_pct
FROM {{ attempts_vs_completed }}
WHERE attempted_count + completed_count <> 0
HAVING count(*) > 0
