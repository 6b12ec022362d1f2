-- Duplicate statistics of the national phone core.
WITH digits AS (
  SELECT regexp_replace(msisdn, '[^0-9]', '', 'g') AS d FROM accounts WHERE msisdn IS NOT NULL
), cores AS (
  SELECT CASE WHEN starts_with(d, '62') THEN substr(d, 3) WHEN starts_with(d, '0') THEN substr(d, 2) ELSE d END AS core
  FROM digits
), per_value AS (
  SELECT core, count(*) AS n FROM cores WHERE core <> '' GROUP BY core
)
SELECT 'phone_core' AS key_name,
       coalesce(sum(n), 0)::BIGINT AS rows_counted,
       count(n)::BIGINT AS distinct_count,
       count_if(n > 1)::BIGINT AS dup_groups,
       coalesce(sum(n - 1), 0)::BIGINT AS extra_rows,
       (count(n) - count_if(n > 1))::BIGINT AS unique_count
FROM per_value
