WITH source AS {{ latest_reports }}
SELECT neighborhood, month_name, event_year, offense, jurisdiction, CAST(sum(COLUMNS('_count$')) AS BIGINT)
FROM {{ counted_source }}
GROUP BY neighborhood, month_name, event_year, offense, jurisdiction
