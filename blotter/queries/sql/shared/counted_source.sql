-- The fact table of the raw rows of `source`, which have been deduplicated already.
SELECT neighborhood, month_name, event_year, offense, jurisdiction,
    weekday_name, time_band, department, robbery_victim, theft_victim,
    count(*) FILTER (attempted = 'SI') AS attempted_count,
    count(*) FILTER (attempted = 'NO') AS completed_count,
    count(*) AS incident_count
FROM {{ cleaned_source }}
GROUP BY ALL
