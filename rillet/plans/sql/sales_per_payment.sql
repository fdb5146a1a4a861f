SELECT payment, CAST(count(*) AS BIGINT) AS n_sales FROM purchases GROUP BY payment
