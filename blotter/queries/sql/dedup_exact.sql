SELECT DISTINCT * FROM archive_incidents
