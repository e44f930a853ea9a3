-- Customer records with the latest filled name and gender of their email.
WITH c AS (
  SELECT *, CASE WHEN trim(email, ' ') <> '' THEN lower(email) END AS member,
         coalesce(regexp_replace(firstname, '[\s\pZ\x{85}\x{1C}-\x{1F}]', '', 'g'), '') <> '' AS f,
         coalesce(regexp_replace(lastname, '[\s\pZ\x{85}\x{1C}-\x{1F}]', '', 'g'), '') <> '' AS l,
         coalesce(regexp_replace(gender, '[\s\pZ\x{85}\x{1C}-\x{1F}]', '', 'g'), '') <> '' AS g
  FROM dim_customer
), n AS (
  SELECT member, firstname, lastname FROM c WHERE member IS NOT NULL AND (f OR l)
  QUALIFY row_number() OVER (PARTITION BY member ORDER BY f AND l DESC, creation_date DESC NULLS LAST, id_customer DESC) = 1
), s AS (
  SELECT member, gender FROM c WHERE member IS NOT NULL AND g
  QUALIFY row_number() OVER (PARTITION BY member ORDER BY creation_date DESC NULLS LAST, id_customer DESC) = 1
), r AS (
  SELECT c.*, CASE WHEN c.member IS NULL THEN c.firstname ELSE n.firstname END AS new_first,
         CASE WHEN c.member IS NULL THEN c.lastname ELSE n.lastname END AS new_last,
         CASE WHEN c.member IS NULL THEN c.gender ELSE s.gender END AS new_gender
  FROM c LEFT JOIN n ON n.member = c.member LEFT JOIN s ON s.member = c.member
)
SELECT id_customer, id_customer_stripe, email, new_first AS firstname, new_last AS lastname, new_gender AS gender, creation_date,
       firstname IS DISTINCT FROM new_first OR lastname IS DISTINCT FROM new_last OR gender IS DISTINCT FROM new_gender AS changed
FROM r
