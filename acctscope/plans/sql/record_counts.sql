-- Row count of each core table.
SELECT 'accounts' AS table_name, count(*)::BIGINT AS total_records FROM accounts
UNION ALL SELECT 'account_orders', count(*)::BIGINT FROM account_orders
UNION ALL SELECT 'payments', count(*)::BIGINT FROM payments
UNION ALL SELECT 'account_activity', count(*)::BIGINT FROM account_activity
