SELECT strftime(min(month_start), '%Y-%m') AS first_month, strftime(max(month_start), '%Y-%m') AS last_month,
    avg(incident_count) AS mean_count
FROM {{ monthly_series }}
