-- A least-squares line through each `series` of the `points`, which have a date and a count.
SELECT series, count(*) AS month_count, avg(y) AS mean_count, CAST(sum(y) AS BIGINT) AS total,
    (count(*) * sum(x * y) - sum(x) * sum(y)) / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0) AS slope,
    (sum(y) - slope * sum(x)) / count(*) AS intercept,
    CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared,
    CASE WHEN slope > 0 THEN 'CRECIENTE' WHEN slope <= 0 THEN 'DECRECIENTE' END AS direction
FROM (
    SELECT series, month_start - min(month_start) OVER (PARTITION BY series) AS x, CAST(incident_count AS HUGEINT) AS y
    FROM points
)
GROUP BY series
