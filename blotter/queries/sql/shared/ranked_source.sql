-- The raw rows of `source`, numbered within their event id. Number 1 is the row that is kept.
SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY offense NULLS LAST, event_year NULLS LAST, month_name NULLS LAST, weekday_name NULLS LAST,
        event_hour NULLS LAST, department NULLS LAST, jurisdiction NULLS LAST, neighborhood NULLS LAST,
        attempted NULLS LAST, robbery_victim NULLS LAST, theft_victim NULLS LAST, note NULLS LAST
) AS copy_no
FROM source
