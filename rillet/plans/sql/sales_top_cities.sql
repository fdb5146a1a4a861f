WITH r AS (
    SELECT city, sum(amount) AS revenue, CAST(count(*) AS BIGINT) AS n_sales FROM purchases
    WHERE city IS NOT NULL AND amount IS NOT NULL GROUP BY city
), n AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, city COLLATE "binary" ASC) AS rank FROM r)
SELECT CAST(rank AS INTEGER) AS rank, city, revenue, n_sales FROM n WHERE rank <= 10
