-- Customer rows whose email is null, empty, blank or padded.
SELECT id_customer, email, issue FROM (
  SELECT id_customer, email,
         CASE WHEN email IS NULL THEN 'null'
              WHEN email = '' THEN 'empty'
              WHEN regexp_full_match(email, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+') THEN 'blank'
              WHEN regexp_matches(email, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]') OR regexp_matches(email, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]$$') THEN 'padded' END AS issue
  FROM dim_customer) WHERE issue IS NOT NULL
