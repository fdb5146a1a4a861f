SELECT category, CAST(count(amount) AS BIGINT) AS n, avg(amount) AS mean_amount,
       stddev_samp(amount) AS stddev_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM purchases GROUP BY category
