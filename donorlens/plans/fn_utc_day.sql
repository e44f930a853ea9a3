-- Charge details with their UTC date.
SELECT id_charge_detail, creation_date, CAST(creation_date AS DATE) AS utc_day FROM dim_charge_detail
