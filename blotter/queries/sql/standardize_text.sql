SELECT event_id, upper(trim(offense, ' ')) AS offense, event_year,
    upper(trim(COLUMNS(['month_name', 'weekday_name']), ' ')), event_hour,
    upper(trim(COLUMNS(['department', 'jurisdiction', 'neighborhood', 'attempted']), ' ')),
    upper(trim(COLUMNS(['robbery_victim', 'theft_victim']), ' ')),
    note
FROM incidents
