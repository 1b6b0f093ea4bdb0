WITH datasets AS (
    SELECT 'raw' AS dataset, column_name, row_number() OVER () AS column_no,
        (SELECT count(*) FROM incidents) AS row_count
    FROM (DESCRIBE incidents)
    UNION ALL
    SELECT 'fact', column_name, row_number() OVER (), (SELECT count(*) FROM incident_counts)
    FROM (DESCRIBE incident_counts)
    UNION ALL
    SELECT 'analysis', column_name, row_number() OVER (), (SELECT count(*) FROM {{ filter_department }})
    FROM (DESCRIBE incident_counts)
)
SELECT dataset, CAST(column_no AS INT) AS column_no, column_name, row_count,
    CAST(count(*) OVER (PARTITION BY dataset) AS INT) AS column_count
FROM datasets
