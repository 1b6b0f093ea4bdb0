SELECT CAST(row_number() OVER (ORDER BY sum(completed_count) DESC, neighborhood) AS INT) AS rank, neighborhood,
    CAST(sum(attempted_count) AS BIGINT) AS attempted_count,
    CAST(sum(completed_count) AS BIGINT) AS completed_count,
    coalesce(100 * sum(attempted_count) / nullif(sum(attempted_count + completed_count), 0), 0) AS attempt_rate_pct
FROM {{ filter_department }}
GROUP BY neighborhood
QUALIFY rank <= 10
