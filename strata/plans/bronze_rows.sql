-- Bronze rows: the raw credit records unchanged.
SELECT * FROM credit_monthly
