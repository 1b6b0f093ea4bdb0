SELECT neighborhood, CAST(row_number() OVER (PARTITION BY neighborhood ORDER BY n DESC, offense) AS INT) AS rank,
    offense, CAST(n AS BIGINT) AS incident_count,
    100 * n / nullif(sum(n) OVER (PARTITION BY neighborhood), 0) AS share_pct,
    share_pct / nullif(100 * sum(n) OVER (PARTITION BY offense) / nullif(sum(n) OVER (), 0), 0) AS location_quotient
FROM (SELECT neighborhood, offense, sum(incident_count) AS n FROM {{ filter_department }} GROUP BY ALL)
QUALIFY rank <= 3
