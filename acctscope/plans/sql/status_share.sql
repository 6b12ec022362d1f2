-- Share of active, pending and suspended accounts among those three.
WITH c AS (
  SELECT status, count(*) AS n FROM accounts WHERE status IN (1, 0, -1) GROUP BY status
)
SELECT CASE status WHEN 1 THEN 'Active' WHEN 0 THEN 'Pending' ELSE 'Suspended' END AS label,
       status, n::BIGINT AS count, n::DOUBLE / (SELECT sum(n) FROM c)::DOUBLE * 100.0 AS percent
FROM c
