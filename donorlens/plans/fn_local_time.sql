-- Charge details with their local wall time.
SELECT id_charge_detail, creation_date, timezone('$tz', creation_date AT TIME ZONE 'UTC') AS local_time FROM dim_charge_detail
