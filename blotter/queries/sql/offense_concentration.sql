SELECT CAST(coalesce(sum(incident_count) FILTER (rank <= 3), 0) AS BIGINT) AS top3_count,
    CAST(coalesce(sum(incident_count), 0) AS BIGINT) AS top10_count,
    100 * top3_count / nullif(top10_count, 0) AS share_pct
FROM {{ offense_shares }}
