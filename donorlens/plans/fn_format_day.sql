-- Charge details with their local day, formatted twice.
SELECT id_charge_detail, strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee,
       strftime(timezone('$tz', creation_date AT TIME ZONE 'UTC'), '%Y-%m-%d') AS journee_again
FROM dim_charge_detail
