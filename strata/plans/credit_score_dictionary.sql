-- Credit-score dictionary over gold rows: most frequent score gets code 0.
WITH silver AS (
WITH marks AS (
  SELECT *,
    replace(replace(replace(age, ' ', ''), '_', ''), '-', '') AS age_s,
    replace(replace(replace(annual_income, ' ', ''), '_', ''), '-', '') AS income_s,
    replace(replace(replace(num_of_delayed_payment, ' ', ''), '_', ''), '-', '') AS delayed_s
  FROM credit_monthly
), typed AS (
  SELECT id, customer_id, month,
    CASE WHEN age IS NULL THEN 0
         WHEN regexp_full_match(age_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(CAST(age_s AS DOUBLE)) AS INTEGER) END AS age,
    CASE WHEN annual_income IS NULL THEN 0.0
         WHEN regexp_full_match(income_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(income_s AS DOUBLE) END AS annual_income,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(credit_history_age, '(\d+) Years\s*and\s*(\d+) Months', 1), '') AS INTEGER), 0) * 12
      + COALESCE(TRY_CAST(NULLIF(regexp_extract(credit_history_age, '(\d+) Years\s*and\s*(\d+) Months', 2), '') AS INTEGER), 0)
      AS credit_history_age_months,
    COALESCE(abs(monthly_inhand_salary), 0.0) AS monthly_inhand_salary,
    CASE WHEN num_of_delayed_payment IS NULL THEN 0
         WHEN regexp_full_match(delayed_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(CAST(delayed_s AS DOUBLE)) AS INTEGER) END AS num_of_delayed_payment_imputed,
    credit_utilization_ratio, credit_score
  FROM marks
)
SELECT * FROM typed
WHERE id IS NOT NULL AND customer_id IS NOT NULL AND month IS NOT NULL
  AND age IS NOT NULL AND annual_income IS NOT NULL AND NOT isnan(annual_income)
  AND credit_history_age_months IS NOT NULL
  AND monthly_inhand_salary IS NOT NULL AND NOT isnan(monthly_inhand_salary)
  AND num_of_delayed_payment_imputed IS NOT NULL
  AND credit_utilization_ratio IS NOT NULL AND NOT isnan(credit_utilization_ratio)
  AND credit_score IS NOT NULL

), latest AS (
  SELECT * FROM silver
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month DESC, id DESC) = 1
)
SELECT credit_score, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, credit_score ASC) - 1 AS DOUBLE) AS code
FROM latest GROUP BY credit_score
