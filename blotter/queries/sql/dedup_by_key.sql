WITH source AS (SELECT * FROM incidents)
SELECT * EXCLUDE (copy_no) FROM {{ ranked_source }} WHERE copy_no = 1
