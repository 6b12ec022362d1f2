-- Up to five example values per issue, from the lowest account ids.
WITH flags AS (SELECT user_id, status, user_email, msisdn, birth_date, hobbies,
       (user_email IS NULL OR user_email = '') AS email_missing,
       coalesce(NOT (user_email IS NULL OR user_email = '')
                AND NOT regexp_full_match(user_email, '[^@ \t\n\x0B\f\r]+@[^@ \t\n\x0B\f\r]+\.[^@ \t\n\x0B\f\r]+'), false) AS email_invalid,
       (msisdn IS NULL OR msisdn = '') AS phone_missing,
       coalesce(NOT (msisdn IS NULL OR msisdn = '') AND NOT regexp_full_match(msisdn, '[0-9]{8,15}'), false) AS phone_malformed,
       birth_date IS NULL AS birth_missing,
       coalesce(year(birth_date) < 1900, false) AS birth_impossible,
       coalesce(birth_date > current_date, false) AS birth_future,
       hobbies IS NULL AS hobbies_null,
       coalesce(regexp_matches(hobbies, '[^A-Za-z0-9 \t\n\x0B\f\r,.\-]'), false) AS hobbies_special,
       coalesce(regexp_matches(hobbies, '[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}]'), false) AS hobbies_emoji,
       (user_email IS NULL OR user_email = '') OR (msisdn IS NULL OR msisdn = '') OR birth_date IS NULL AS missing_any
FROM accounts), tagged AS (
  SELECT 'email_invalid' AS issue, user_id, user_email AS example FROM flags WHERE email_invalid
  UNION ALL SELECT 'phone_malformed', user_id, msisdn FROM flags WHERE phone_malformed
  UNION ALL SELECT 'birth_impossible', user_id,
         lpad(CASE WHEN year(birth_date) <= 0 THEN 1 - year(birth_date) ELSE year(birth_date) END::VARCHAR, 4, '0')
         || '-' || lpad(month(birth_date)::VARCHAR, 2, '0') || '-' || lpad(day(birth_date)::VARCHAR, 2, '0')
         FROM flags WHERE birth_impossible
  UNION ALL SELECT 'birth_future', user_id,
         lpad(CASE WHEN year(birth_date) <= 0 THEN 1 - year(birth_date) ELSE year(birth_date) END::VARCHAR, 4, '0')
         || '-' || lpad(month(birth_date)::VARCHAR, 2, '0') || '-' || lpad(day(birth_date)::VARCHAR, 2, '0')
         FROM flags WHERE birth_future
  UNION ALL SELECT 'hobbies_special', user_id, left(hobbies, 80) FROM flags WHERE hobbies_special
), examples AS (
  SELECT issue, row_number() OVER (PARTITION BY issue ORDER BY user_id)::INTEGER AS rank, user_id, example
  FROM tagged QUALIFY rank <= 5
)
SELECT issue, rank, user_id, example FROM examples
