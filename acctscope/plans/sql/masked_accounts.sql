-- Every account in the search result shape with the phone masked.
SELECT user_id, full_name, user_email, CASE WHEN msisdn IS NULL OR msisdn = '' THEN NULL
            WHEN length(msisdn) <= 2 THEN repeat('*', length(msisdn))
            WHEN length(msisdn) <= 8 THEN left(msisdn, 2) || repeat('*', length(msisdn) - 2)
            ELSE left(msisdn, 4) || '****' || right(msisdn, 4) END AS msisdn, status,
       create_time AT TIME ZONE 'UTC' AS created_at
FROM accounts
