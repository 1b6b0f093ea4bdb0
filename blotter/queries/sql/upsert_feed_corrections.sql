WITH stored AS {{ dedup_by_key }}, latest AS {{ latest_reports }}
SELECT *, CAST(NULL AS BIGINT) AS report_id, 'kept' AS change_kind
FROM stored ANTI JOIN latest ON stored.event_id IS NOT DISTINCT FROM latest.event_id
UNION ALL BY NAME
SELECT * EXCLUDE (received_at),
    CASE WHEN EXISTS (SELECT 1 FROM stored WHERE stored.event_id IS NOT DISTINCT FROM latest.event_id)
        THEN 'updated' ELSE 'inserted' END AS change_kind
FROM latest
