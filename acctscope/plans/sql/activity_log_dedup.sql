-- One row per event id from its earliest delivery; ties take the smallest non-NULL value.
WITH firsts AS (
  SELECT *, min(received_at) OVER (PARTITION BY activity_id) AS first_received FROM account_activity
)
SELECT activity_id,
       min(user_id) FILTER (WHERE received_at = first_received) AS user_id,
       min(ip_address) FILTER (WHERE received_at = first_received) AS ip_address,
       min(activity_timestamp) FILTER (WHERE received_at = first_received) AT TIME ZONE 'UTC' AS activity_timestamp,
       min(received_at) AT TIME ZONE 'UTC' AS received_at
FROM firsts GROUP BY activity_id
