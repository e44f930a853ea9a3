-- Charge details with 1 January of their local year.
SELECT id_charge_detail, make_date(year(timezone('$tz', creation_date AT TIME ZONE 'UTC')), 1, 1) AS year_start FROM dim_charge_detail
