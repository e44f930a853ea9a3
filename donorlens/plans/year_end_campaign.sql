-- Per local year: one-time giving in the year-end campaign and its share.
WITH v AS (SELECT f.id_charge, c.email, lower(c.email) AS email_l, f.amount, d.creation_date, d.description
  FROM fact_charge f
  JOIN dim_customer c ON c.id_customer = f.id_customer
  JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
  WHERE lower(d.status) = 'succeeded' AND d.is_refunded = 0
    AND c.email IS NOT NULL AND trim(c.email, ' ') <> '' AND lower(d.description) = 'contribution unique')
SELECT CAST(year(timezone('$tz', creation_date AT TIME ZONE 'UTC')) AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE (month(timezone('$tz', creation_date AT TIME ZONE 'UTC')) = 11 AND day(timezone('$tz', creation_date AT TIME ZONE 'UTC')) >= 27 OR month(timezone('$tz', creation_date AT TIME ZONE 'UTC')) = 12)) AS BIGINT) AS campaign_charges,
       CAST(count(DISTINCT email_l) FILTER (WHERE (month(timezone('$tz', creation_date AT TIME ZONE 'UTC')) = 11 AND day(timezone('$tz', creation_date AT TIME ZONE 'UTC')) >= 27 OR month(timezone('$tz', creation_date AT TIME ZONE 'UTC')) = 12)) AS BIGINT) AS campaign_donors,
       CAST(coalesce(sum(amount) FILTER (WHERE (month(timezone('$tz', creation_date AT TIME ZONE 'UTC')) = 11 AND day(timezone('$tz', creation_date AT TIME ZONE 'UTC')) >= 27 OR month(timezone('$tz', creation_date AT TIME ZONE 'UTC')) = 12)), 0) AS DECIMAL(18,2)) AS campaign_total,
       CAST(sum(amount) AS DECIMAL(18,2)) AS year_total,
       CASE WHEN sum(amount) IS NULL OR sum(amount) = 0 THEN NULL
            ELSE CAST(coalesce(sum(amount) FILTER (WHERE (month(timezone('$tz', creation_date AT TIME ZONE 'UTC')) = 11 AND day(timezone('$tz', creation_date AT TIME ZONE 'UTC')) >= 27 OR month(timezone('$tz', creation_date AT TIME ZONE 'UTC')) = 12)), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS share
FROM v GROUP BY 1
