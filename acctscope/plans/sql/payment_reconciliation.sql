-- every order with its payments: count, total, balance, and payments that repeat an amount
WITH by_amount AS (
  SELECT order_id, transaction_amount, count(*) AS n
  FROM payments WHERE order_id IS NOT NULL GROUP BY ALL
), paid AS (
  SELECT order_id, sum(n) AS n, sum(transaction_amount * n) AS total,
         sum(CASE WHEN transaction_amount IS NULL THEN 0 ELSE n - 1 END) AS repeated
  FROM by_amount GROUP BY order_id
)
SELECT o.order_id, o.user_id, o.order_amount,
       coalesce(p.n, 0)::BIGINT AS payment_count,
       coalesce(p.total, 0)::DECIMAL(38, 2) AS paid_total,
       (o.order_amount - coalesce(p.total, 0))::DECIMAL(38, 2) AS balance,
       coalesce(p.repeated, 0)::BIGINT AS repeated_payments
FROM account_orders o LEFT JOIN paid p USING (order_id)
