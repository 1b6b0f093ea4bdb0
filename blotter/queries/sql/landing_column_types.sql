WITH cells AS (
    SELECT file_name, column_no, header_name, CASE WHEN is_data THEN fields[column_no] END AS value
    FROM {{ landing_header_map }} JOIN {{ landing_fields }} USING (file_name)
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN try_cast(value AS BIGINT) END AS number FROM cells
)
SELECT file_name, column_no, header_name, count(value) AS value_count, count(number) AS integer_count,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN count(try_cast(number AS INT)) = count(value) THEN 'int'
        WHEN count(number) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM typed
GROUP BY file_name, column_no, header_name
