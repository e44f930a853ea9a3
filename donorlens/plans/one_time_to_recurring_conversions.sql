-- Members whose first one-time gift was followed by a subscription.
WITH v AS (SELECT f.id_charge, c.email, lower(c.email) AS email_l, f.amount, d.creation_date, d.description
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''),
f AS (SELECT email_l AS email, min(creation_date) AS first_gift_at FROM v WHERE lower(description) = 'contribution unique' GROUP BY email_l),
s AS (SELECT lower(c.email) AS email, d.creation_date AS created, fs.amount
      FROM fact_subscription fs JOIN dim_customer c ON c.id_customer = fs.id_customer
      JOIN dim_subscription_detail d ON d.id_subscription_detail = fs.id_subscription_detail),
l AS (SELECT f.email, f.first_gift_at, s.created, s.amount FROM f JOIN s ON s.email = f.email WHERE s.created > f.first_gift_at),
m AS (SELECT email, first_gift_at, min(created) AS subscribed_at FROM l GROUP BY email, first_gift_at)
SELECT m.email, m.first_gift_at, m.subscribed_at,
       CAST(floor((epoch_us(m.subscribed_at) - epoch_us(m.first_gift_at)) / 86400000000.0) AS BIGINT) AS days_to_convert,
       (SELECT max(l.amount) FROM l WHERE l.email = m.email AND l.created = m.subscribed_at) AS subscription_amount
FROM m
