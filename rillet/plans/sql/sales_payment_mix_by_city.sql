WITH c AS (
    SELECT city, payment, CAST(count(*) AS BIGINT) AS n_sales FROM purchases
    WHERE city IS NOT NULL AND payment IS NOT NULL GROUP BY 1, 2
)
SELECT city, payment, n_sales, n_sales / sum(n_sales) OVER (PARTITION BY city) AS share FROM c
