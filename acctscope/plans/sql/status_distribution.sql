-- Row counts in the fixed status buckets.
SELECT CASE WHEN status IS NULL THEN 'null' WHEN status BETWEEN -2 AND 3 THEN status::VARCHAR ELSE 'other' END AS bucket,
       count(*)::BIGINT AS count
FROM accounts GROUP BY 1
