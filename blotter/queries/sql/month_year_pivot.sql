SELECT month_name, month_position, CAST(coalesce(COLUMNS('^y[0-9]+$'), 0) AS BIGINT)
FROM (
    SELECT month_name, month_position, 'y' || event_year AS heading, incident_count
    FROM {{ monthly_totals }} JOIN {{ months }} USING (month_name)
) PIVOT (sum(incident_count) FOR heading IN (
    'y2005', 'y2006', 'y2007', 'y2008', 'y2009', 'y2010', 'y2011', 'y2012', 'y2013', 'y2014', 'y2015',
    'y2016', 'y2017', 'y2018', 'y2019', 'y2020', 'y2021', 'y2022', 'y2023', 'y2024', 'y2025'
))
