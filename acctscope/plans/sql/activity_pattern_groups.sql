-- UTC calendar hours with more than one active account, largest first (first ten).
WITH rows AS (
  SELECT strftime(date_trunc('hour', activity_timestamp AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:00:00.000Z') AS shared_attribute, user_id, activity_timestamp AS ts FROM account_activity WHERE activity_timestamp IS NOT NULL AND user_id IS NOT NULL
), groups AS (
  SELECT shared_attribute, count(DISTINCT user_id)::BIGINT AS user_count,
         list(DISTINCT user_id ORDER BY user_id) AS user_ids,
         min(ts) AT TIME ZONE 'UTC' AS first_activity, max(ts) AT TIME ZONE 'UTC' AS last_activity
  FROM rows GROUP BY shared_attribute HAVING count(DISTINCT user_id) > 1
)
SELECT row_number() OVER (ORDER BY user_count DESC, shared_attribute)::INTEGER AS group_rank,
       shared_attribute, 'activity_pattern' AS attribute_type, user_count, user_ids, first_activity, last_activity, 'low' AS confidence
FROM groups ORDER BY group_rank LIMIT 10
