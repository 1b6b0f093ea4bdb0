SELECT CAST(coalesce(sum(attempted_count), 0) AS BIGINT) AS attempted_count,
    CAST(coalesce(sum(completed_count), 0) AS BIGINT) AS completed_count,
    100 * sum(attempted_count) / nullif(sum(attempted_count + completed_count), 0) AS attempt_rate_pct
FROM {{ filter_department }}
