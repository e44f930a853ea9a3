-- Charges whose refund flag disagrees with the refunded amount.
SELECT * FROM (
  SELECT DISTINCT f.id_charge,
         CASE WHEN d.is_refunded = 1 AND (f.amount_refunded IS NULL OR f.amount_refunded = 0) THEN 'flag_without_amount'
              WHEN d.is_refunded = 0 AND f.amount_refunded > 0 THEN 'amount_without_flag'
              WHEN f.amount IS NOT NULL AND f.amount_refunded > f.amount THEN 'over_refund' END AS kind,
         d.is_refunded, f.amount, f.amount_refunded
  FROM fact_charge f JOIN dim_charge_detail d ON d.id_charge_detail = f.id_charge_detail
) WHERE kind IS NOT NULL
