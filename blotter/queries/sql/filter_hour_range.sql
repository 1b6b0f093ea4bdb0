SELECT * FROM incidents WHERE regexp_full_match(event_hour, ' *0*(1?[0-9]|2[0-3]) *')
