WITH clean AS {{ clean_incidents }}, cells AS (
    SELECT event_id, 'neighborhood' AS given_column, 'jurisdiction' AS checked_column,
        neighborhood AS given_value, jurisdiction AS checked_value FROM clean
    UNION ALL SELECT event_id, 'jurisdiction', 'department', jurisdiction, department FROM clean
    UNION ALL SELECT event_id, 'robbery_victim', 'offense', robbery_victim, offense FROM clean
    UNION ALL SELECT event_id, 'theft_victim', 'offense', theft_victim, offense FROM clean
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY given_column, given_value, checked_value) AS pair_count,
        count(*) OVER (PARTITION BY given_column, given_value) AS given_count
    FROM cells WHERE given_value IS NOT NULL AND checked_value IS NOT NULL
)
SELECT *, first(checked_value) OVER (PARTITION BY given_column, given_value ORDER BY pair_count DESC, checked_value)
    AS usual_value
FROM counted QUALIFY 100 * pair_count < given_count
