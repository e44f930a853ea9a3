-- Provider ids on two or more customer rows.
SELECT id_customer_stripe, CAST(count(*) AS BIGINT) AS customer_rows, min(id_customer) AS min_id_customer,
       max(id_customer) AS max_id_customer, CAST(count(DISTINCT lower(email)) AS BIGINT) AS distinct_emails
FROM dim_customer WHERE id_customer_stripe IS NOT NULL
GROUP BY id_customer_stripe HAVING count(*) >= 2
