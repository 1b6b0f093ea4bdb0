WITH known AS (SELECT list(header_name ORDER BY place) AS expected FROM {{ landing_headers }})
SELECT file_name,
    coalesce(starts_with(header_line, chr(65279)), false) AS has_bom,
    coalesce(array_to_string(list_filter(expected, lambda name: name NOT IN names), ','), '') AS missing_headers,
    coalesce(array_to_string(list_filter(names, lambda name: name NOT IN expected), ','), '') AS unknown_headers,
    count(*) FILTER (is_after_header AND NOT is_data) AS blank_lines,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(fields) < len(names)) AS short_lines,
    count(*) FILTER (is_data AND len(fields) > len(names)) AS long_lines
FROM {{ landing_fields }} CROSS JOIN known
GROUP BY file_name, header_line, names, expected
