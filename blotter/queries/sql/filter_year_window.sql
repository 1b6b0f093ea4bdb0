SELECT * FROM incidents
WHERE regexp_full_match(event_year, ' *[0-9]+ *') AND try_cast(event_year AS INT) BETWEEN 2005 AND 2025
