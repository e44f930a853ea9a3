-- Distinct in-window one-time gifts without the charge id.
SELECT DISTINCT lower(c.email) AS email, c.id_customer_stripe, d.creation_date, f.amount
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND lower(d.description) = 'contribution unique'
    AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
