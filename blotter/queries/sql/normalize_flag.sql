SELECT * REPLACE (
    CASE WHEN upper(trim(attempted, ' ')) IN ('SI', 'S', 'SÍ', '1', 'TRUE') THEN 'SI' ELSE 'NO' END AS attempted
)
FROM incidents
