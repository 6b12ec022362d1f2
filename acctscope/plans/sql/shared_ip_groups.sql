-- Addresses used by more than one account, largest first (first ten).
WITH rows AS (
  SELECT ip_address AS shared_attribute, user_id, activity_timestamp AS ts FROM account_activity WHERE ip_address IS NOT NULL AND ip_address <> '' AND user_id IS NOT NULL
), groups AS (
  SELECT shared_attribute, count(DISTINCT user_id)::BIGINT AS user_count,
         list(DISTINCT user_id ORDER BY user_id) AS user_ids,
         min(ts) AT TIME ZONE 'UTC' AS first_activity, max(ts) AT TIME ZONE 'UTC' AS last_activity
  FROM rows GROUP BY shared_attribute HAVING count(DISTINCT user_id) > 1
)
SELECT row_number() OVER (ORDER BY user_count DESC, shared_attribute)::INTEGER AS group_rank,
       shared_attribute, 'ip_address' AS attribute_type, user_count, user_ids, first_activity, last_activity, 'high' AS confidence
FROM groups ORDER BY group_rank LIMIT 10
