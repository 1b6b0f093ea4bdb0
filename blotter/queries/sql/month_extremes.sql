SELECT strftime(first(month_start ORDER BY incident_count DESC, month_start), '%Y-%m') AS busiest_month,
    max(incident_count) AS busiest_count,
    strftime(first(month_start ORDER BY incident_count, month_start), '%Y-%m') AS quietest_month,
    min(incident_count) AS quietest_count
FROM {{ monthly_series }}
