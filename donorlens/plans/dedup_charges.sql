-- One row per distinct charge id, values unchanged.
SELECT DISTINCT * FROM fact_charge
