SELECT category, sum(amount) AS revenue FROM purchases GROUP BY category
