WITH r AS (
    SELECT city, sum(amount) AS revenue FROM purchases WHERE city IS NOT NULL AND amount IS NOT NULL GROUP BY city
), c AS (
    SELECT *, row_number() OVER w AS rank, sum(revenue) OVER w / (SELECT sum(revenue) FROM r) AS cum_share,
           coalesce(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / (SELECT sum(revenue) FROM r) AS prev_share
    FROM r WINDOW w AS (ORDER BY revenue DESC, city COLLATE "binary" ASC)
)
SELECT CAST(rank AS INTEGER) AS rank, city, revenue, cum_share FROM c WHERE prev_share < 0.8 OR rank = 1
