SELECT category, CASE WHEN (CAST(sum(amount) AS VARCHAR) = 'nan') OR isinf(sum(amount)) THEN sum(amount) ELSE CAST(round(TRY_CAST(CAST(sum(amount) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS total_sales
FROM purchases GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST
