SELECT neighborhood, CAST(row_number() OVER (ORDER BY count(*) DESC, neighborhood) AS INT) AS rank,
    count(*) AS incident_count,
    count(*) FILTER (attempted = 'SI') AS attempted_count,
    count(*) FILTER (attempted = 'NO') AS completed_count,
    round_even(count(*) FILTER (attempted = 'SI') / count(*) * 100 * 100, 0) / 100 AS attempt_rate_pct
FROM {{ clean_incidents }}
WHERE department = 'MONTEVIDEO'
GROUP BY neighborhood
