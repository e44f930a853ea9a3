-- Customer emails and their lowercase form.
SELECT id_customer, email, lower(email) AS email_lower FROM dim_customer
