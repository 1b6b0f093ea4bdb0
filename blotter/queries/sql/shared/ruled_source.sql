-- The raw rows of `source` with the list of rules that each fails, and the first of them.
SELECT *, failed[1] AS rule_name
FROM (
    SELECT * EXCLUDE (markers, m, y, h), list_filter([
        CASE WHEN coalesce(upper(trim(offense, ' ')), '') IN markers THEN 'null_offense' END,
        CASE WHEN y IN markers THEN 'null_year' END,
        CASE WHEN m IN markers THEN 'null_month' END,
        CASE WHEN coalesce(upper(trim(neighborhood, ' ')), '') IN markers THEN 'null_neighborhood' END,
        CASE WHEN coalesce(upper(trim(jurisdiction, ' ')), '') IN markers THEN 'null_jurisdiction' END,
        CASE WHEN y NOT IN markers AND NOT (regexp_full_match(y, '0*[0-9]{4}')
            AND try_cast(y AS INT) BETWEEN 2005 AND 2025) THEN 'year_range' END,
        CASE WHEN m NOT IN markers AND m NOT IN (SELECT month_name FROM {{ months }}) THEN 'month_spelling' END,
        CASE WHEN NOT regexp_full_match(h, '0*(1?[0-9]|2[0-3])') THEN 'hour_range' END
    ], lambda rule: rule IS NOT NULL) AS failed
    FROM (
        SELECT *, {{ markers }} AS markers,
            coalesce(upper(trim(month_name, ' ')), '') AS m,
            coalesce(upper(trim(event_year, ' ')), '') AS y,
            coalesce(trim(event_hour, ' '), '') AS h
        FROM source
    )
)
