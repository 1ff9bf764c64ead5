-- Missing, marked and unusable values of the dirty text fields of the raw credit records.
SELECT 'age' AS field, count(*) AS n_rows, count(*) - count(age) AS n_null,
       count(*) FILTER (WHERE regexp_matches(age, '[ _-]')) AS n_marked,
       count(*) FILTER (WHERE age IS NOT NULL AND NOT regexp_full_match(replace(replace(replace(age, ' ', ''), '_', ''), '-', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_unusable
FROM credit_monthly
UNION ALL
SELECT 'annual_income' AS field, count(*) AS n_rows, count(*) - count(annual_income) AS n_null,
       count(*) FILTER (WHERE regexp_matches(annual_income, '[ _-]')) AS n_marked,
       count(*) FILTER (WHERE annual_income IS NOT NULL AND NOT regexp_full_match(replace(replace(replace(annual_income, ' ', ''), '_', ''), '-', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_unusable
FROM credit_monthly
UNION ALL
SELECT 'num_of_delayed_payment' AS field, count(*) AS n_rows, count(*) - count(num_of_delayed_payment) AS n_null,
       count(*) FILTER (WHERE regexp_matches(num_of_delayed_payment, '[ _-]')) AS n_marked,
       count(*) FILTER (WHERE num_of_delayed_payment IS NOT NULL AND NOT regexp_full_match(replace(replace(replace(num_of_delayed_payment, ' ', ''), '_', ''), '-', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_unusable
FROM credit_monthly
UNION ALL
SELECT 'credit_history_age' AS field, count(*) AS n_rows, count(*) - count(credit_history_age) AS n_null,
       count(*) FILTER (WHERE credit_history_age IS NOT NULL
                        AND NOT regexp_full_match(credit_history_age, '(\d+) Years\s*and\s*(\d+) Months')) AS n_marked,
       count(*) FILTER (WHERE credit_history_age IS NOT NULL
                        AND NOT regexp_matches(credit_history_age, '(\d+) Years\s*and\s*(\d+) Months')) AS n_unusable
FROM credit_monthly
