-- The valid rows of `source` in clean form, without deduplication. Other columns pass through.
SELECT * EXCLUDE (markers, failed, rule_name) REPLACE (
    CASE WHEN upper(trim(event_id, ' ')) NOT IN markers THEN event_id END AS event_id,
    upper(trim(offense, ' ')) AS offense,
    CAST(event_year AS INT) AS event_year,
    upper(trim(month_name, ' ')) AS month_name,
    CASE WHEN upper(trim(weekday_name, ' ')) NOT IN markers THEN upper(trim(weekday_name, ' '))
        ELSE 'DESCONOCIDO' END AS weekday_name,
    CAST(event_hour AS INT) AS event_hour,
    CASE WHEN upper(trim(department, ' ')) NOT IN markers THEN upper(trim(department, ' ')) END AS department,
    upper(trim(jurisdiction, ' ')) AS jurisdiction,
    upper(trim(neighborhood, ' ')) AS neighborhood,
    CASE WHEN upper(trim(attempted, ' ')) IN ('SI', 'S', 'SÍ', '1', 'TRUE') THEN 'SI' ELSE 'NO' END AS attempted,
    CASE WHEN upper(trim(robbery_victim, ' ')) NOT IN markers THEN upper(trim(robbery_victim, ' ')) END
        AS robbery_victim,
    CASE WHEN upper(trim(theft_victim, ' ')) NOT IN markers THEN upper(trim(theft_victim, ' ')) END AS theft_victim,
    CASE WHEN upper(trim(note, ' ')) NOT IN markers THEN note END AS note
), ['MADRUGADA', 'MAÑANA', 'TARDE', 'NOCHE'][try_cast(event_hour AS INT) // 6 + 1] AS time_band
FROM (SELECT *, {{ markers }} AS markers FROM {{ ruled_source }} WHERE rule_name IS NULL)
