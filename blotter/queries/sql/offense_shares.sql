SELECT *, 100 * incident_count / nullif(sum(incident_count) OVER (), 0) AS share_pct
FROM (
    SELECT CAST(row_number() OVER (ORDER BY incident_count DESC, offense) AS INT) AS rank, *
    FROM {{ offense_report }} QUALIFY rank <= 10
)
