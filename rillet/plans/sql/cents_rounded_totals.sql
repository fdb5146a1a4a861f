SELECT category, sum(amount) AS total, CASE WHEN (CAST(sum(amount) AS VARCHAR) = 'nan') THEN 0.0 ELSE floor(sum(amount) * 100 + 0.5) / 100 END AS total_cents
FROM purchases GROUP BY category
