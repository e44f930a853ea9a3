-- Recurring charges and the best open subscription of their customer.
WITH s AS (
  SELECT DISTINCT fs.id_subscription_detail AS id, fs.id_customer, fs.amount, d.creation_date AS created, x.canceled_at
  FROM fact_subscription fs JOIN dim_subscription_detail d ON d.id_subscription_detail = fs.id_subscription_detail
  LEFT JOIN (SELECT id, min(canceled_at) AS canceled_at FROM cancelled_subscription GROUP BY id) x ON x.id = fs.id_subscription_detail
), c AS (
  SELECT DISTINCT f.id_charge, f.id_customer, f.amount, d.creation_date AS charged_at, lower(d.status) AS status
  FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.description) NOT LIKE '%unique%'
), p AS (
  SELECT c.id_charge, s.id, s.created, coalesce(s.amount = c.amount, false) AS same,
         list_min([abs(date_diff('day', CAST(CAST(s.created AS DATE) + to_months(CAST(k AS INT)) AS DATE), CAST(c.charged_at AS DATE)))
                   for k in range(0, date_diff('month', CAST(s.created AS DATE), CAST(c.charged_at AS DATE)) + 2)]) AS away
  FROM c JOIN s ON s.id_customer = c.id_customer AND CAST(s.created AS DATE) <= CAST(c.charged_at AS DATE)
    AND (s.canceled_at IS NULL OR s.canceled_at >= c.charged_at)
), b AS (
  SELECT id_charge, id, count(*) OVER (PARTITION BY id_charge) AS candidates, count(*) FILTER (WHERE same) OVER (PARTITION BY id_charge) AS same_amount
  FROM p QUALIFY row_number() OVER (PARTITION BY id_charge ORDER BY same DESC, away, created DESC, id DESC) = 1
)
SELECT c.id_charge, c.id_customer, c.charged_at, c.status, b.id AS id_subscription_detail,
       CAST(coalesce(b.candidates, 0) AS BIGINT) AS candidates, CAST(coalesce(b.same_amount, 0) AS BIGINT) AS same_amount
FROM c LEFT JOIN b ON b.id_charge = c.id_charge
