-- Open-status subscriptions that have a cancellation event.
SELECT d.id_subscription_detail, d.status, d.creation_date AS created, max(c.canceled_at) AS last_canceled_at
FROM dim_subscription_detail d JOIN cancelled_subscription c ON c.id = d.id_subscription_detail
WHERE lower(regexp_replace(d.status, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}\x{1C}-\x{1F}]+$$', '', 'g')) IN ('active', 'past_due', 'trialing')
GROUP BY d.id_subscription_detail, d.status, d.creation_date
