WITH usual AS (
    SELECT neighborhood AS place, first(jurisdiction ORDER BY n DESC, jurisdiction) AS usual_jurisdiction
    FROM (SELECT neighborhood, jurisdiction, count(*) AS n FROM {{ clean_incidents }} GROUP BY ALL)
    GROUP BY neighborhood
), rejected AS (
    SELECT * EXCLUDE (rule_name), {{ markers }} AS missing,
        trim(event_year, ' ') AS year_text, upper(trim(month_name, ' ')) AS month_text,
        trim(event_hour, ' ') AS time_text
    FROM {{ quarantine_rejected_rows }}
    WHERE rule_name <> 'duplicate'
), repairs AS (
    SELECT *,
        CASE WHEN regexp_full_match(year_text, '[0-9]\.[0-9]{3}') THEN replace(year_text, '.', '') END AS new_year,
        (
            SELECT min(accepted.month_name) FROM {{ months }} AS accepted
            WHERE accepted.month_name <> month_text AND (accepted.month_name[:3] = month_text[:3]
                OR regexp_full_match(month_text, '[0-9]{1,2}') AND month_no = try_cast(month_text AS INT))
        ) AS new_month,
        nullif(regexp_extract(time_text, '^([0-9]{1,2}):[0-5][0-9]$', 1), '') AS new_hour,
        CASE WHEN coalesce(upper(trim(jurisdiction, ' ')), '') IN missing THEN usual_jurisdiction END AS new_district
    FROM rejected LEFT JOIN usual ON place = upper(trim(neighborhood, ' '))
), source AS (
    SELECT event_id, offense, coalesce(new_year, event_year) AS event_year,
        coalesce(new_month, month_name) AS month_name, weekday_name, coalesce(new_hour, event_hour) AS event_hour,
        department, coalesce(new_district, jurisdiction) AS jurisdiction, neighborhood, attempted,
        robbery_victim, theft_victim, note,
        concat_ws(',', IF(new_year IS NULL, NULL, 'event_year'), IF(new_month IS NULL, NULL, 'month_name'),
            IF(new_hour IS NULL, NULL, 'event_hour'), IF(new_district IS NULL, NULL, 'jurisdiction')) AS mended
    FROM repairs
)
SELECT * EXCLUDE (mended), mended AS repaired_columns FROM {{ cleaned_source }}
