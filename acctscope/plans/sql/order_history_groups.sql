-- Accounts with the same order count and rounded order total, largest first (first ten).
WITH per_user AS (
  SELECT user_id, count(*) AS order_count, round(sum(order_amount), 0) AS rounded,
         min(order_date) AS first_ts, max(order_date) AS last_ts
  FROM account_orders WHERE user_id IS NOT NULL GROUP BY user_id
), sig AS (
  SELECT 'order_count=' || order_count::VARCHAR || ',sum≈' || coalesce(rounded::DECIMAL(38, 0)::VARCHAR, 'null') AS shared_attribute,
         user_id, first_ts, last_ts
  FROM per_user
), groups AS (
  SELECT shared_attribute, count(*)::BIGINT AS user_count, list(user_id ORDER BY user_id) AS user_ids,
         min(first_ts) AT TIME ZONE 'UTC' AS first_activity, max(last_ts) AT TIME ZONE 'UTC' AS last_activity
  FROM sig GROUP BY shared_attribute HAVING count(*) > 1
)
SELECT row_number() OVER (ORDER BY user_count DESC, shared_attribute)::INTEGER AS group_rank,
       shared_attribute, 'order_history' AS attribute_type, user_count, user_ids, first_activity, last_activity,
       'medium' AS confidence
FROM groups ORDER BY group_rank LIMIT 10
