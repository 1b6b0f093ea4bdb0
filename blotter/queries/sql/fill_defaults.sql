SELECT * REPLACE (coalesce(weekday_name, 'DESCONOCIDO') AS weekday_name, coalesce(attempted, 'NO') AS attempted)
FROM {{ sentinel_to_null }}
