-- Missing and dangling references between the core tables.
SELECT 'account_orders' AS child_table, 'user_id' AS child_column, 'accounts' AS parent_table, 'user_id' AS parent_column,
       count(*)::BIGINT AS total_rows, count_if(o.user_id IS NULL)::BIGINT AS null_refs,
       count_if(o.user_id IS NOT NULL AND o.user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL))::BIGINT AS orphan_rows,
       count(DISTINCT o.user_id) FILTER (WHERE o.user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL))::BIGINT AS orphan_values
FROM account_orders o
UNION ALL
SELECT 'account_activity', 'user_id', 'accounts', 'user_id',
       count(*)::BIGINT, count_if(a.user_id IS NULL)::BIGINT,
       count_if(a.user_id IS NOT NULL AND a.user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL))::BIGINT,
       count(DISTINCT a.user_id) FILTER (WHERE a.user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL))::BIGINT
FROM account_activity a
UNION ALL
SELECT 'payments', 'order_id', 'account_orders', 'order_id',
       count(*)::BIGINT, count_if(p.order_id IS NULL)::BIGINT,
       count_if(p.order_id IS NOT NULL AND p.order_id NOT IN (SELECT order_id FROM account_orders WHERE order_id IS NOT NULL))::BIGINT,
       count(DISTINCT p.order_id) FILTER (WHERE p.order_id NOT IN (SELECT order_id FROM account_orders WHERE order_id IS NOT NULL))::BIGINT
FROM payments p
