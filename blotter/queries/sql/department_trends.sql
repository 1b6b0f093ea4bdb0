WITH points AS (
    SELECT department AS series, make_date(event_year, month_no, 1) AS month_start,
        sum(incident_count) AS incident_count
    FROM incident_counts JOIN {{ months }} USING (month_name)
    WHERE event_year BETWEEN 2005 AND 2025
    GROUP BY ALL
)
SELECT series AS department, month_count, mean_count, slope, intercept, r_squared, direction FROM {{ fitted_points }}
