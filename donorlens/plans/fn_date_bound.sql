-- Customers created by local midnight of 1 January of the run year.
SELECT id_customer, creation_date FROM dim_customer
WHERE creation_date <= timezone('UTC', TIMESTAMP '$cohort_start 00:00:00' AT TIME ZONE '$tz')
