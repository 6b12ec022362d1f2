-- Validated and normalised parameters of every logged request (one row per id).
WITH r AS (
  SELECT * FROM api_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1
), p AS (
  SELECT *,
         regexp_replace(q, '^[ \t\n\x0B\f\r\p{Z}\x{FEFF}]+|[ \t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS tq,
         nullif(regexp_extract(coalesce(limit_param, ''), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1), '')::DOUBLE AS lim_n,
         nullif(regexp_extract(coalesce(offset_param, ''), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1), '')::DOUBLE AS off_n,
         nullif(regexp_extract(coalesce(threshold_param, ''),
                '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '')::DOUBLE AS th_n,
         CASE WHEN regexp_full_match(q, '[0-9]{1,19}') THEN TRY_CAST(q AS BIGINT) END AS qid
  FROM r
), d AS (
  SELECT *,
         regexp_replace(tq, '[ \t\n\x0B\f\r\p{Z}\x{FEFF}-]', '', 'g') AS stripped
  FROM p
), k AS (
  SELECT *,
         CASE WHEN search_type IS NULL THEN
                CASE WHEN contains(tq, '@') THEN 'email'
                     WHEN regexp_full_match(stripped, '\+?[0-9]+')
                       THEN CASE WHEN length(regexp_replace(stripped, '^\+', '')) >= 10 THEN 'phone' ELSE 'user_id' END
                     ELSE 'name' END
              ELSE search_type END AS s_kind,
         CASE WHEN search_type IS NULL THEN tq ELSE q END AS s_term,
         CASE WHEN q IS NULL OR q = '' THEN 'ip_address' ELSE q END AS g_kind
  FROM d
), e AS (
  SELECT *,
         CASE endpoint
           WHEN 'search' THEN CASE WHEN search_type IS NOT NULL AND search_type NOT IN ('email', 'phone', 'user_id', 'name') THEN 'invalid_type'
                                   WHEN s_term IS NULL OR s_term = '' THEN 'empty_query' END
           WHEN 'groups' THEN CASE WHEN g_kind NOT IN ('ip_address', 'order_history', 'activity_pattern') THEN 'invalid_method' END
           WHEN 'profile' THEN CASE WHEN qid IS NULL THEN 'invalid_id' END
           WHEN 'duplicates' THEN CASE WHEN qid IS NULL THEN 'invalid_id' END
         END AS error
  FROM k
)
SELECT request_id, endpoint,
       CASE WHEN error IS NULL THEN CASE endpoint WHEN 'search' THEN s_kind WHEN 'groups' THEN g_kind END END AS kind,
       CASE WHEN error IS NULL AND endpoint = 'search' THEN s_term END AS term,
       CASE WHEN error IS NULL AND endpoint IN ('profile', 'duplicates') THEN qid END AS target_id,
       CASE WHEN endpoint IN ('search', 'groups', 'duplicates') THEN
            (CASE WHEN lim_n IS NULL OR lim_n < 1 THEN 10 WHEN lim_n > 100 THEN 100 ELSE lim_n::INTEGER END)::INTEGER END AS limit_value,
       CASE WHEN endpoint = 'search' THEN
            (CASE WHEN off_n IS NULL OR off_n < 0 THEN 0 WHEN off_n > 2147483647 THEN 2147483647 ELSE off_n::INTEGER END)::INTEGER END AS offset_value,
       CASE WHEN endpoint = 'duplicates' THEN
            CASE WHEN th_n IS NULL OR isnan(th_n) THEN 0.7 ELSE least(greatest(th_n, 0.0), 1.0) END END AS threshold,
       error
FROM e
