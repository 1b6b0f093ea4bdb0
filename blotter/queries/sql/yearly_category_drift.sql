WITH clean AS {{ clean_incidents }}, cells AS (
    SELECT column_name, event_year, value, count(*) AS n
    FROM clean UNPIVOT INCLUDE NULLS (value FOR column_name IN (offense, neighborhood, jurisdiction, department,
        weekday_name, time_band, attempted, robbery_victim, theft_victim))
    GROUP BY ALL
), years AS (
    SELECT event_year, count(*) AS n FROM clean GROUP BY event_year
), changes AS (
    SELECT seen.column_name, this.event_year, seen.value, this.n AS row_count, this.n * last.n AS whole,
        now.n AS now_count, old.n AS old_count, coalesce(now.n, 0) * last.n - coalesce(old.n, 0) * this.n AS change
    FROM years AS this JOIN years AS last ON last.event_year = this.event_year - 1
    CROSS JOIN (SELECT DISTINCT column_name, value FROM cells) AS seen
    LEFT JOIN cells AS now ON (now.column_name, now.event_year) = (seen.column_name, this.event_year)
        AND now.value IS NOT DISTINCT FROM seen.value
    LEFT JOIN cells AS old ON (old.column_name, old.event_year) = (seen.column_name, last.event_year)
        AND old.value IS NOT DISTINCT FROM seen.value
    WHERE now.n IS NOT NULL OR old.n IS NOT NULL
)
SELECT column_name, event_year, row_count, sum(abs(change)) / whole / 2 AS distance,
    count(*) FILTER (old_count IS NULL) AS new_values, count(*) FILTER (now_count IS NULL) AS vanished_values,
    first(value ORDER BY abs(change) DESC, value NULLS LAST) AS top_value,
    first(change ORDER BY abs(change) DESC, value NULLS LAST) / whole AS top_change
FROM changes GROUP BY column_name, event_year, row_count, whole
