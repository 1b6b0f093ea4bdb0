-- A member's key is its place by the load that first holds it, then by its columns.
WITH firsts AS (
    SELECT *,
        min(event_year > 2023) OVER (PARTITION BY department, jurisdiction, neighborhood) AS place_load,
        min(event_year > 2023) OVER (PARTITION BY weekday_name, time_band) AS slot_load,
        min(event_year > 2023) OVER (PARTITION BY offense, robbery_victim, theft_victim) AS offense_load
    FROM incident_counts
), keyed AS (
    SELECT *,
        dense_rank() OVER (ORDER BY place_load, department NULLS FIRST, jurisdiction, neighborhood) AS place_key,
        dense_rank() OVER (ORDER BY event_year, month_name) AS period_key,
        dense_rank() OVER (ORDER BY slot_load, weekday_name NULLS FIRST, time_band NULLS FIRST) AS slot_key,
        dense_rank() OVER (ORDER BY offense_load, offense, robbery_victim NULLS FIRST, theft_victim NULLS FIRST)
            AS offense_key
    FROM firsts
)
SELECT place_key, period_key, slot_key, offense_key, department, jurisdiction, neighborhood, event_year, month_name,
    weekday_name, time_band, offense, robbery_victim, theft_victim,
    CAST(sum(attempted_count) AS BIGINT) AS attempted_count,
    CAST(sum(completed_count) AS BIGINT) AS completed_count,
    CAST(sum(incident_count) AS BIGINT) AS incident_count
FROM keyed
GROUP BY ALL
