-- Every month from the first to the last of the capital's dated rows.
SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
FROM {{ capital_months }}
