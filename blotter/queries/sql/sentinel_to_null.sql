SELECT CASE WHEN upper(trim(COLUMNS(*), ' ')) NOT IN ('SIN DATO', 'SIN DATOS', 'N/A', 'NA', 'NULL', 'NONE', '')
    THEN COLUMNS(*) END
FROM incidents
