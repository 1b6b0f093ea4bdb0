SELECT month_name, CAST(sum(incident_count) AS BIGINT) AS incident_count, month_position
FROM {{ filter_department }} JOIN {{ months }} USING (month_name)
GROUP BY month_name, month_position
