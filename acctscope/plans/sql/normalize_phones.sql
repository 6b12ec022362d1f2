-- The national core and the two dialable forms of every stored phone.
WITH d AS (
  SELECT user_id, msisdn, regexp_replace(msisdn, '[^0-9]', '', 'g') AS digits FROM accounts
), c AS (
  SELECT user_id, msisdn,
         nullif(CASE WHEN starts_with(digits, '62') THEN substr(digits, 3)
                     WHEN starts_with(digits, '0') THEN substr(digits, 2) ELSE digits END, '') AS core
  FROM d
)
SELECT user_id, msisdn, core AS phone_core, '62' || core AS phone_intl, '0' || core AS phone_local FROM c
