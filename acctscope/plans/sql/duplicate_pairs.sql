-- The forty most shared email and phone values, each with its two lowest ids.
WITH keyed_ids AS (
  SELECT 'email' AS key_name, lower(user_email) AS key, user_id FROM accounts
  UNION ALL SELECT 'phone', msisdn, user_id FROM accounts
), vals AS (
  SELECT key_name, key, count(*) AS n, min(user_id) AS id1,
         list(user_id ORDER BY user_id)[2] AS id2
  FROM keyed_ids WHERE key IS NOT NULL AND key <> '' GROUP BY key_name, key HAVING count(*) > 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key_name ORDER BY n DESC, key) AS group_rank FROM vals
), keyed AS (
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
SELECT key_name, group_rank::INTEGER AS group_rank, id1, id2, 1.0::DOUBLE AS similarity,
       (SELECT sum(extra_rows) FROM stats)::BIGINT AS total_duplicates
FROM ranked WHERE group_rank <= 40
