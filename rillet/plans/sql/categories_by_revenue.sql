SELECT category, sum(amount) AS revenue FROM purchases GROUP BY category ORDER BY revenue DESC NULLS LAST, category NULLS FIRST
