-- The non-zero issues with count, severity and examples, in fixed order.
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
FROM accounts), counters AS (SELECT count(*)::BIGINT AS total,
       count_if(email_missing)::BIGINT AS email_missing, count_if(email_invalid)::BIGINT AS email_invalid,
       count_if(phone_missing)::BIGINT AS phone_missing, count_if(phone_malformed)::BIGINT AS phone_malformed,
       count_if(birth_missing)::BIGINT AS birth_missing, count_if(birth_impossible)::BIGINT AS birth_impossible,
       count_if(birth_future)::BIGINT AS birth_future, count_if(hobbies_null)::BIGINT AS hobbies_null,
       count_if(hobbies_special)::BIGINT AS hobbies_special, count_if(hobbies_emoji)::BIGINT AS hobbies_emoji,
       count_if(missing_any)::BIGINT AS missing_any
FROM flags), tagged AS (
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
),
issues AS (
  SELECT 1 AS issue_order, 'email' AS field, 'invalid_format' AS issue_type, 'email_invalid' AS flag, email_invalid AS count, total FROM counters
  UNION ALL SELECT 2, 'phone', 'missing', 'phone_missing', phone_missing, total FROM counters
  UNION ALL SELECT 3, 'phone', 'malformed', 'phone_malformed', phone_malformed, total FROM counters
  UNION ALL SELECT 4, 'birth_date', 'impossible_date', 'birth_impossible', birth_impossible, total FROM counters
  UNION ALL SELECT 5, 'birth_date', 'future_date', 'birth_future', birth_future, total FROM counters
  UNION ALL SELECT 6, 'hobbies', 'special_chars_or_emoji', 'hobbies_special', hobbies_special, total FROM counters
), ex AS (
  SELECT issue, list(example ORDER BY rank) AS examples FROM examples GROUP BY issue
)
SELECT issue_order::INTEGER AS issue_order, field, issue_type, count::BIGINT AS count,
       CASE WHEN total > 0 AND count::DOUBLE / total >= 0.25 THEN 'high'
            WHEN total > 0 AND count::DOUBLE / total >= 0.05 THEN 'medium' ELSE 'low' END AS severity,
       CASE WHEN flag = 'phone_missing' THEN []::VARCHAR[] ELSE coalesce(ex.examples, []::VARCHAR[]) END AS examples
FROM issues LEFT JOIN ex ON ex.issue = issues.flag
WHERE count > 0
