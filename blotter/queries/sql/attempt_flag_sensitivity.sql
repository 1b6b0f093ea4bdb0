SELECT upper(trim(offense, ' ')) AS offense,
    count(*) FILTER (upper(trim(attempted, ' ')) IN ('SI', 'S', 'SÍ', '1', 'TRUE')) AS yes_count,
    count(*) FILTER (upper(trim(attempted, ' ')) IN ('NO', 'N', '0', 'FALSE')) AS no_count,
    count(*) - yes_count - no_count AS unknown_count,
    100 * yes_count / count(*) AS reported_rate_pct,
    100 * yes_count / nullif(yes_count + no_count, 0) AS known_rate_pct
FROM {{ ruled_events }}
WHERE rule_name IS NULL
GROUP BY 1
