-- Customers whose email is present and not only spaces.
SELECT id_customer, email FROM dim_customer WHERE email IS NOT NULL AND trim(email, ' ') <> ''
