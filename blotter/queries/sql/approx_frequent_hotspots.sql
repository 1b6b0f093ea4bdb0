SELECT neighborhood, offense, event_hour, count(*) AS count_estimate,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_count
FROM {{ clean_incidents }}
WHERE department = 'MONTEVIDEO'
GROUP BY neighborhood, offense, event_hour
QUALIFY count_estimate * 1000 >= total_count
