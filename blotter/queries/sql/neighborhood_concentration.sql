SELECT *, 100 * top3_count / nullif(incident_count, 0) AS top3_share_pct
FROM (
    SELECT arg_min(neighborhood, rank) AS top_neighborhood,
        CAST(coalesce(sum(incident_count), 0) AS BIGINT) AS top3_count
    FROM {{ top_neighborhoods }} WHERE rank <= 3
)
CROSS JOIN (SELECT incident_count FROM {{ volume_summary }})
