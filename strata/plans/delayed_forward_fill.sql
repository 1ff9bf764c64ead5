-- Delayed-payment counts (null stays null) filled forward within each customer.
WITH d AS (
  SELECT id, customer_id, month, CASE WHEN regexp_full_match(replace(replace(replace(num_of_delayed_payment, ' ', ''), '_', ''), '-', ''),
                             '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(CAST(replace(replace(replace(num_of_delayed_payment, ' ', ''), '_', ''), '-', '') AS DOUBLE)) AS INTEGER) END AS delayed_payments
  FROM credit_monthly
)
SELECT id, customer_id, month, delayed_payments,
       last_value(delayed_payments IGNORE NULLS) OVER (
         PARTITION BY customer_id ORDER BY month, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS delayed_payments_filled
FROM d
