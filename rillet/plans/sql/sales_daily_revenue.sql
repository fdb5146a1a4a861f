SELECT sale_date, CAST(count(*) AS BIGINT) AS n_sales, sum(amount) AS revenue,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS n_refunds
FROM purchases WHERE sale_date IS NOT NULL GROUP BY sale_date ORDER BY sale_date
