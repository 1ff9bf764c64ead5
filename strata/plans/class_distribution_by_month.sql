-- Credit-score classes per reporting month, with each class's share of its month.
SELECT month, credit_score, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM credit_monthly
WHERE credit_score IS NOT NULL
GROUP BY month, credit_score
