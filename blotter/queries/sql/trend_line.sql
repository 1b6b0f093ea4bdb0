SELECT month_start, CAST(month_start - min(month_start) OVER () AS INT) AS elapsed_days, incident_count,
    intercept + slope * elapsed_days AS fitted_count
FROM {{ monthly_series }} CROSS JOIN {{ linear_trend }}
