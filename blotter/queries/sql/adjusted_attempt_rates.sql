WITH rated AS (
    SELECT neighborhood, attempted_count AS attempts, attempted_count + completed_count AS cases,
        coalesce(sum(attempts) OVER (PARTITION BY offense) / nullif(sum(cases) OVER (PARTITION BY offense), 0), 0)
            AS offense_rate,
        sum(attempts) OVER () / nullif(sum(cases) OVER (), 0) AS overall_rate
    FROM {{ filter_department }}
)
SELECT neighborhood, CAST(sum(cases) AS BIGINT) AS case_count, CAST(sum(attempts) AS BIGINT) AS attempted_count,
    kahan_sum(cases * offense_rate) AS expected_attempts,
    sum(attempts) / nullif(expected_attempts, 0) AS attempt_ratio,
    attempt_ratio * 100 * overall_rate AS adjusted_rate_pct
FROM rated
GROUP BY neighborhood, overall_rate
