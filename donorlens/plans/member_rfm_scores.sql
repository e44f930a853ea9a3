-- Recency, frequency and monetary quintile scores per member.
WITH v AS (SELECT f.id_charge, c.email, lower(c.email) AS email_l, f.amount, d.creation_date, d.description
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> ''),
p AS (SELECT email_l AS email,
             CAST(floor((epoch_us(timezone('UTC', TIMESTAMP '$as_of 00:00:00' AT TIME ZONE '$tz')) - epoch_us(max(creation_date))) / 86400000000.0) AS BIGINT) AS recency_days,
             CAST(count(*) AS BIGINT) AS frequency, CAST(sum(amount) AS DECIMAL(18,2)) AS monetary
      FROM v WHERE timezone('$tz', creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00' GROUP BY email_l)
SELECT email, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, email) AS INTEGER) AS r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC NULLS LAST, email) AS INTEGER) AS f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC NULLS LAST, email) AS INTEGER) AS m_score
FROM p
