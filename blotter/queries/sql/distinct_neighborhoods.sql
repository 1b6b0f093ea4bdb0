SELECT count(DISTINCT neighborhood) AS neighborhood_count FROM {{ filter_department }}
