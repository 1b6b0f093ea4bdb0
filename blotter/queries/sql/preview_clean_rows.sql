SELECT CAST(row_number() OVER (ORDER BY event_year, month_name, event_hour, time_band, offense, neighborhood) AS INT)
    AS row_no,
    event_year, month_name, event_hour, time_band, offense, neighborhood
FROM {{ clean_incidents }}
QUALIFY row_no <= 5
