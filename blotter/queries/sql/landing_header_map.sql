SELECT file_name, column_no, header_name, column_name
FROM (
    SELECT file_name, CAST(generate_subscripts(names, 1) AS INT) AS column_no, unnest(names) AS header_name
    FROM {{ landing_fields }} WHERE is_header
)
LEFT JOIN {{ landing_headers }} USING (header_name)
