SELECT volume.incident_count, attempted_count, completed_count, fact_rows, neighborhood_count, top_neighborhood,
    top3_share_pct, attempt_rate_pct, extremes.*, change.*
FROM {{ volume_summary }} AS volume, {{ global_attempt_rate }}, {{ distinct_neighborhoods }},
    {{ neighborhood_concentration }}, {{ year_extremes }} AS extremes, {{ first_last_change }} AS change
