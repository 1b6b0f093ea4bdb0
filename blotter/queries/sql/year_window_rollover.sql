WITH years AS (
    SELECT CAST(event_year AS INT) AS event_year, count(*) AS stored
    FROM {{ ruled_events }}
    WHERE failed = [] OR (failed = ['year_range'] AND regexp_full_match(event_year, ' *0*2026 *'))
    GROUP BY ALL
)
SELECT event_year,
    CASE WHEN event_year = 2026 THEN 0 ELSE stored END AS rows_before,
    CASE WHEN event_year = 2005 THEN 0 ELSE stored END AS rows_after,
    CASE event_year WHEN 2005 THEN 'expired' WHEN 2026 THEN 'admitted' ELSE 'unchanged' END AS change_kind
FROM years
