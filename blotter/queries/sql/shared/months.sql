-- The accepted month names, with their number and their place in calendar order.
SELECT * FROM (VALUES
    ('ENERO', 1, 1), ('FEBRERO', 2, 2), ('MARZO', 3, 3), ('ABRIL', 4, 4), ('MAYO', 5, 5), ('JUNIO', 6, 6),
    ('JULIO', 7, 7), ('AGOSTO', 8, 8), ('SETIEMBRE', 9, 9), ('SEPTIEMBRE', 9, 10), ('OCTUBRE', 10, 11),
    ('NOVIEMBRE', 11, 12), ('DICIEMBRE', 12, 13)
) AS months (month_name, month_no, month_position)
