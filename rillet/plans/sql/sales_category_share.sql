SELECT category, sum(amount) AS revenue,
       sum(amount) / (SELECT sum(amount) FROM purchases) AS share
FROM purchases GROUP BY category HAVING count(amount) > 0
