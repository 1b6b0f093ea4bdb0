-- Each landing line as a list of values, beside its file's cleaned header names.
-- The header is the first line that is not blank; a file may have none.
WITH split AS (
    SELECT *, line_no IS NOT DISTINCT FROM
        min(line_no) FILTER (trim(line, ' ') <> '') OVER (PARTITION BY file_name) AS is_header
    FROM landing_lines
), parsed AS (
    SELECT *, list_transform(
        regexp_extract_all(
            CASE WHEN is_header THEN replace(line, chr(65279), '') ELSE line END || ';',
            '("(?:[^"\\]|\\.)*"|[^;]*);', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
    ) AS fields
    FROM split
)
SELECT parsed.*, header.line AS header_line, parsed.line_no > header.line_no AS is_after_header,
    list_transform(coalesce(header.fields, []),
        lambda name: trim(trim(coalesce(name, ''), ' ' || chr(9) || chr(160)), '"')) AS names,
    NOT parsed.is_header AND trim(parsed.line, ' ') <> '' AS is_data
FROM parsed LEFT JOIN parsed AS header ON header.file_name = parsed.file_name AND header.is_header
