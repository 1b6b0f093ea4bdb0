WITH points AS (SELECT 1 AS series, * FROM {{ monthly_series }})
SELECT coalesce(month_count, 0) AS month_count, slope, intercept, r_squared, direction
FROM (SELECT 1 AS series) LEFT JOIN {{ fitted_points }} USING (series)
