-- The eleven quality flags of every account.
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
FROM accounts)
SELECT user_id, email_missing, email_invalid, phone_missing, phone_malformed, birth_missing,
       birth_impossible, birth_future, hobbies_null, hobbies_special, hobbies_emoji, missing_any
FROM flags
