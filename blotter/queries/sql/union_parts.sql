SELECT * FROM incidents
UNION ALL BY NAME
SELECT CAST(COLUMNS(*) AS VARCHAR) FROM archive_incidents
