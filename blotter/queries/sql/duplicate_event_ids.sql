WITH ids AS (
    SELECT event_id, count(*) AS row_count, count(DISTINCT whole_row) AS version_count
    FROM incidents AS whole_row GROUP BY event_id HAVING count(*) > 1
), disputes AS (
    SELECT event_id, column_name
    FROM incidents UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (event_id))))
    GROUP BY ALL HAVING count(DISTINCT [value]) > 1
)
SELECT ids.event_id, row_count, version_count,
    coalesce(string_agg(column_name, ',' ORDER BY place), '') AS differing_columns
FROM ids
LEFT JOIN (disputes JOIN {{ landing_headers }} USING (column_name))
    ON ids.event_id IS NOT DISTINCT FROM disputes.event_id
GROUP BY ALL
