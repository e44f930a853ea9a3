-- The overview under the older rules: blank emails are members, and only charges with an amount are counted.
WITH gift AS (  -- every valid charge, with its local day and whether it is a one-time gift
  SELECT lower(who.email) AS email, who.firstname, who.lastname, who.gender, fact_charge.amount,
         lower(detail.description) = 'contribution unique' AS once,
         strftime(timezone('$tz', detail.creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS day
  FROM dim_charge_detail AS detail JOIN fact_charge USING (id_charge_detail) JOIN dim_customer AS who USING (id_customer)
  WHERE detail.status ILIKE 'succeeded' AND detail.is_refunded = 0 AND who.email <> ' '
), figures AS (  -- the same figures for every identity, and for every email and kind of gift
  SELECT email, once, grouping(once) = 1 AS identity,
         min(firstname) AS prenom, min(lastname) AS nom_de_famille, min(gender) AS genre,
         {'n': count(amount), 'amounts': count(DISTINCT amount), 'total': CAST(sum(amount) AS DECIMAL(18,2)),
          'mean': CASE WHEN count(amount) > 0 THEN CAST(CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + count(amount)) // (2 * count(amount))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END,
          'first': min(day), 'last': max(day)} AS own
  FROM gift
  GROUP BY GROUPING SETS ((email, lower(firstname), lower(lastname), lower(gender)), (email, once))
), member AS (  -- identities, each with the figures of its email's two kinds of gift
  SELECT *, any_value(own) FILTER (WHERE NOT identity AND NOT once) OVER same_email AS monthly,
         any_value(own) FILTER (WHERE NOT identity AND once) OVER same_email AS single
  FROM figures WINDOW same_email AS (PARTITION BY email) QUALIFY identity
), subscriptions AS (
  SELECT lower(email) AS email, count(*) AS nb_subscription,
         string_agg(status, ', ' ORDER BY id_subscription_detail) AS statut_souscription
  FROM dim_subscription_detail JOIN fact_subscription USING (id_subscription_detail) JOIN dim_customer USING (id_customer)
  WHERE email <> '' GROUP BY ALL
)
SELECT email, prenom, nom_de_famille, genre,
       monthly.amounts AS nbs_de_montant_recurrent_different, monthly.n AS nbs_txn_recurrente,
       monthly.mean AS montant_moyen_recurrent, monthly.total AS montant_recurrent_total,
       monthly.first AS premiere_txn_recurrente, monthly.last AS derniere_txn_recurrente,
       single.n AS nbs_txn_unique, single.amounts AS nbs_de_montant_unique_different,
       single.mean AS montant_moyen_unique, single.total AS montant_unique_total,
       single.first AS premiere_txn_unique, single.last AS derniere_txn_unique,
       statut_souscription, nb_subscription, own.last AS derniere_txn, own.first AS premiere_txn,
       own.n AS nbs_de_txns_globales, own.total AS montant_global, own.mean AS montant_global_moyen
FROM member LEFT JOIN subscriptions USING (email)
