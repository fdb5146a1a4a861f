WITH d AS (
    SELECT city, sale_date, sum(amount) AS rev FROM purchases
    WHERE city IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
), n AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY rev DESC, sale_date ASC) AS rk,
                count(*) OVER (PARTITION BY city) AS n_days FROM d)
SELECT city, sale_date AS peak_date, rev AS peak_revenue, CAST(n_days AS BIGINT) AS n_days FROM n WHERE rk = 1
