SELECT category, quantile_cont(amount, 0.5) AS median_amount, quantile_cont(amount, 0.9) AS p90_amount
FROM purchases WHERE amount IS NOT NULL GROUP BY category
