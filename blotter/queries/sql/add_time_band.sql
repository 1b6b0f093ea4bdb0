SELECT *, ['MADRUGADA', 'MAÑANA', 'TARDE', 'NOCHE'][event_hour // 6 + 1] AS time_band
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_hour, ' *[0-9]+ *') THEN try_cast(event_hour AS INT) END AS event_hour
    )
    FROM incidents
)
