SELECT strftime(sale_date, '%Y-%m') AS month, category, CAST(count(*) AS BIGINT) AS n_sales,
       sum(amount) AS revenue
FROM purchases WHERE sale_date IS NOT NULL GROUP BY 1, 2
