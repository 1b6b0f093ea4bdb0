WITH source AS {{ dated_reports }}
SELECT received_date, coalesce(rule_name, 'valid') AS outcome, count(*) AS report_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY received_date) AS share_pct
FROM {{ ruled_source }}
GROUP BY received_date, outcome
