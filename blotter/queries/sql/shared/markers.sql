-- Text that stands for a missing value.
SELECT ['SIN DATO', 'SIN DATOS', 'N/A', 'NA', 'NULL', 'NONE', '']
