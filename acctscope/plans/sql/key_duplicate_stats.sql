-- Distinct, shared and surplus values of the email and raw phone keys.
WITH keyed AS (
  SELECT 'email' AS key_name, lower(user_email) AS key FROM accounts
  UNION ALL SELECT 'phone', msisdn FROM accounts
), per_value AS (
  SELECT key_name, key, count(*) AS n FROM keyed WHERE key IS NOT NULL AND key <> '' GROUP BY key_name, key
), key_names AS (
  SELECT * FROM (VALUES ('email'), ('phone')) AS t(key_name)
), stats AS (
  SELECT key_names.key_name,
         coalesce(sum(n), 0)::BIGINT AS rows_counted,
         count(n)::BIGINT AS distinct_count,
         count_if(n > 1)::BIGINT AS dup_groups,
         coalesce(sum(n - 1), 0)::BIGINT AS extra_rows,
         (count(n) - count_if(n > 1))::BIGINT AS unique_count
  FROM key_names LEFT JOIN per_value USING (key_name)
  GROUP BY key_names.key_name
)
SELECT key_name, rows_counted, distinct_count, dup_groups, extra_rows, unique_count FROM stats
