-- The cleaning steps in order.
SELECT * FROM (VALUES
    (1, 'duplicate'), (2, 'null_offense'), (3, 'null_year'), (4, 'null_month'), (5, 'null_neighborhood'),
    (6, 'null_jurisdiction'), (7, 'year_range'), (8, 'month_spelling'), (9, 'hour_range')
) AS rules (step, rule_name)
