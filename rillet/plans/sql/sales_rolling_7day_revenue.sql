WITH d AS (
    SELECT city, sale_date, sum(amount) AS s, count(*) AS c FROM purchases
    WHERE sale_date IS NOT NULL AND city IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
)
SELECT a.city, a.sale_date, sum(b.s) AS revenue_7d, CAST(sum(b.c) AS BIGINT) AS n_sales_7d
FROM d a JOIN d b ON a.city = b.city AND b.sale_date BETWEEN a.sale_date - INTERVAL 6 DAY AND a.sale_date
GROUP BY 1, 2
