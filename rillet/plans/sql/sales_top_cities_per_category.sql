WITH r AS (
    SELECT category, city, sum(amount) AS revenue FROM purchases
    WHERE category IS NOT NULL AND city IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
), n AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, city COLLATE "binary" ASC) AS rank FROM r
)
SELECT category, CAST(rank AS INTEGER) AS rank, city, revenue FROM n WHERE rank <= 3
