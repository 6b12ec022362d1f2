-- Count per status code with its display label.
SELECT status,
       CASE status WHEN 1 THEN 'Active' WHEN 0 THEN 'Pending' WHEN -1 THEN 'Suspended'
                   ELSE 'Status ' || coalesce(status::VARCHAR, 'null') END AS label,
       count(*)::BIGINT AS count
FROM accounts GROUP BY status
