-- Charge details with the run date and the days from their local day to it.
SELECT id_charge_detail, DATE '$as_of' AS as_of,
       CAST(datediff('day', CAST(timezone('$tz', creation_date AT TIME ZONE 'UTC') AS DATE), DATE '$as_of') AS INTEGER) AS days_to_run
FROM dim_charge_detail
