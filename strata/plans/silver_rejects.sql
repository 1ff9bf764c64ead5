-- Raw credit records that silver drops, with the first reason that applies.
WITH marks AS (
  SELECT *,
    replace(replace(replace(age, ' ', ''), '_', ''), '-', '') AS age_s,
    replace(replace(replace(annual_income, ' ', ''), '_', ''), '-', '') AS income_s,
    replace(replace(replace(num_of_delayed_payment, ' ', ''), '_', ''), '-', '') AS delayed_s
  FROM credit_monthly
), flags AS (
  SELECT id, customer_id, month,
    age IS NOT NULL AND NOT regexp_full_match(age_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS bad_age,
    annual_income IS NOT NULL AND NOT regexp_full_match(income_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS bad_income,
    num_of_delayed_payment IS NOT NULL AND NOT regexp_full_match(delayed_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS bad_delayed,
    id IS NULL OR customer_id IS NULL OR month IS NULL AS null_key,
    credit_utilization_ratio IS NULL OR isnan(credit_utilization_ratio) AS null_util,
    credit_score IS NULL AS null_score
  FROM marks
)
SELECT id, customer_id, month,
  CASE WHEN bad_age THEN 'unparsed_age'
       WHEN bad_income THEN 'unparsed_annual_income'
       WHEN bad_delayed THEN 'unparsed_delayed_payments'
       WHEN null_key THEN 'null_key'
       WHEN null_util THEN 'null_utilization'
       ELSE 'null_score' END AS reason
FROM flags
WHERE bad_age OR bad_income OR bad_delayed OR null_key OR null_util OR null_score
