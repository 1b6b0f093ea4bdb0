-- The header of each incident column.
SELECT * FROM (VALUES
    (1, 'ID_EVENTO', 'event_id'), (2, 'DELITO', 'offense'), (3, 'AÑO', 'event_year'), (4, 'MES', 'month_name'),
    (5, 'DIA_SEMANA', 'weekday_name'), (6, 'HORA', 'event_hour'), (7, 'DEPTO', 'department'),
    (8, 'JURISDICCION', 'jurisdiction'), (9, 'BARRIO_MONTEVIDEO', 'neighborhood'), (10, 'TENTATIVA', 'attempted'),
    (11, 'VICT_RAP', 'robbery_victim'), (12, 'VICT_HUR', 'theft_victim'), (13, 'OBSERVACIONES', 'note')
) AS headers (place, header_name, column_name)
