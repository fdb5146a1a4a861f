SELECT payment, CAST(count(*) AS BIGINT) AS n_sales, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM purchases GROUP BY payment
