SELECT * FROM incidents WHERE upper(trim(month_name, ' ')) IN (SELECT month_name FROM {{ months }})
