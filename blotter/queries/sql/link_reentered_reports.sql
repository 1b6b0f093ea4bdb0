WITH RECURSIVE noted AS MATERIALIZED (
    SELECT * FROM {{ clean_incidents }} WHERE event_id IS NOT NULL AND length(note) >= 40
), links AS MATERIALIZED (
    SELECT a.event_id AS one, b.event_id AS other
    FROM noted AS a JOIN noted AS b ON a.note = b.note AND a.event_id <> b.event_id
    WHERE list_count(list_filter([
        a.offense <> b.offense, a.event_year <> b.event_year, a.month_name <> b.month_name,
        a.event_hour <> b.event_hour, a.jurisdiction <> b.jurisdiction, a.neighborhood <> b.neighborhood,
        a.attempted <> b.attempted
    ], lambda differs: differs)) <= 1
), reached (event_id, member) AS (
    SELECT one, one FROM links
    UNION
    SELECT event_id, other FROM reached JOIN links ON member = one
)
SELECT event_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY event_id
