SELECT CASE grouping(city, category) WHEN 0 THEN 'city_category' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city, category, CAST(count(*) AS BIGINT) AS n_sales, sum(amount) AS revenue
FROM purchases GROUP BY ROLLUP (city, category)
