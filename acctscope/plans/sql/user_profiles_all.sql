-- Every account with its order, payment and activity rollups.
WITH o AS (
  SELECT user_id, count(*) AS order_count FROM account_orders WHERE user_id IS NOT NULL GROUP BY user_id
), p AS (
  SELECT o2.user_id, sum(p.transaction_amount) AS paid
  FROM payments p JOIN account_orders o2 ON p.order_id = o2.order_id
  WHERE o2.user_id IS NOT NULL GROUP BY o2.user_id
), a AS (
  SELECT user_id, count(*) AS activity_count, max(activity_timestamp) AS last_activity
  FROM account_activity WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT acc.user_id, acc.full_name, acc.user_email,
       CASE WHEN acc.msisdn IS NULL OR acc.msisdn = '' THEN NULL
            WHEN length(acc.msisdn) <= 2 THEN repeat('*', length(acc.msisdn))
            WHEN length(acc.msisdn) <= 8 THEN left(acc.msisdn, 2) || repeat('*', length(acc.msisdn) - 2)
            ELSE left(acc.msisdn, 4) || '****' || right(acc.msisdn, 4) END AS msisdn, acc.status,
       coalesce(o.order_count, 0)::BIGINT AS order_count,
       coalesce(p.paid, 0)::DECIMAL(38, 2) AS transaction_total,
       coalesce(a.activity_count, 0)::BIGINT AS activity_count,
       a.last_activity AT TIME ZONE 'UTC' AS last_activity,
       acc.create_time AT TIME ZONE 'UTC' AS created_at
FROM accounts acc
LEFT JOIN o ON o.user_id = acc.user_id
LEFT JOIN p ON p.user_id = acc.user_id
LEFT JOIN a ON a.user_id = acc.user_id
