-- Charge details in the local-time report window.
SELECT id_charge_detail, creation_date, strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee
FROM dim_charge_detail WHERE timezone('$tz', creation_date AT TIME ZONE 'UTC') >= TIMESTAMP '$start 00:00:00' AND timezone('$tz', creation_date AT TIME ZONE 'UTC') < TIMESTAMP '$as_of 00:00:00'
