-- The capital's fact rows of the accepted years and month names, dated.
SELECT *, make_date(event_year, month_no, 1) AS month_start
FROM {{ filter_department }} JOIN {{ months }} USING (month_name)
WHERE event_year BETWEEN 2005 AND 2025
