-- Succeeded in-window charges paired with same-UTC-day subscriptions of their customer.
SELECT f.id_charge, f.id_customer, s.id_subscription_detail, CAST(d.creation_date AS DATE) AS utc_day, s.amount AS subscription_amount
FROM fact_charge f
JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
JOIN fact_subscription s ON s.id_customer = f.id_customer
JOIN dim_subscription_detail sd ON sd.id_subscription_detail = s.id_subscription_detail
WHERE lower(d.status) = 'succeeded' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', d.creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
  AND CAST(sd.creation_date AS DATE) = CAST(d.creation_date AS DATE)
