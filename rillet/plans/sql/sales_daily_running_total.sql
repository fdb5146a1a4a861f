WITH d AS (
    SELECT category, sale_date, sum(amount) AS day_revenue FROM purchases
    WHERE sale_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT category, sale_date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY category ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM d
