-- Birth-date metrics of the quality report.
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
FROM flags)
SELECT total, (total - birth_missing)::BIGINT AS present, birth_missing AS missing_count,
       CASE WHEN total = 0 THEN 0.0 ELSE floor((birth_missing)::DOUBLE / (total)::DOUBLE * 10000.0 + 0.5) / 100.0 END AS missing_percent,
       (birth_impossible + birth_future)::BIGINT AS invalid_dates,
       birth_impossible AS impossible_dates, birth_future AS future_dates
FROM counters
