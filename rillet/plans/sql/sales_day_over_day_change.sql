WITH d AS (
    SELECT category, sale_date, sum(amount) AS revenue FROM purchases
    WHERE sale_date IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, a.sale_date, a.revenue, b.revenue AS prev_revenue, a.revenue - b.revenue AS change
FROM d a LEFT JOIN d b ON a.category = b.category AND b.sale_date = a.sale_date - INTERVAL 1 DAY
