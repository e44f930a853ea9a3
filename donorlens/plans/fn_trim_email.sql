-- Customer emails with surrounding spaces removed.
SELECT id_customer, email, trim(email, ' ') AS email_trimmed FROM dim_customer
