SELECT category, CAST(count(DISTINCT city) AS BIGINT) AS n_cities FROM purchases GROUP BY category
