SELECT CAST(isodow(sale_date) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS n_sales,
       sum(amount) AS revenue, avg(amount) AS avg_amount
FROM purchases WHERE sale_date IS NOT NULL GROUP BY 1
