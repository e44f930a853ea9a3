-- Normalised emails held by two or more customer rows.
SELECT norm AS email, CAST(count(*) AS BIGINT) AS customer_rows,
       CAST(count(DISTINCT email) AS BIGINT) AS email_spellings,
       CAST(count(DISTINCT (lower(firstname), lower(lastname))) AS BIGINT) AS name_variants,
       min(creation_date) AS first_created, max(creation_date) AS last_created
FROM (SELECT *, lower(regexp_replace(email, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+$$', '', 'g')) AS norm FROM dim_customer) x
WHERE norm IS NOT NULL AND norm <> ''
GROUP BY norm HAVING count(*) >= 2
