-- Existing-donor emails of the run year.
SELECT lower(email) AS email, CAST(count(*) AS BIGINT) AS customer_rows, min(creation_date) AS first_created
FROM dim_customer WHERE creation_date <= timezone('UTC', TIMESTAMP '$cohort_start 00:00:00' AT TIME ZONE '$tz') GROUP BY lower(email)
