WITH t AS (
    SELECT *, trim(sale_time) AS st FROM purchases
), h AS (
    SELECT *, CAST(split_part(st, ':', 1) AS INTEGER) AS hour, CAST(split_part(st, ':', 2) AS INTEGER) AS minute
    FROM t WHERE regexp_full_match(st, '[0-9]{1,2}:[0-9]{2}')
)
SELECT hour, CAST(count(*) AS BIGINT) AS n_sales, sum(amount) AS revenue
FROM h WHERE hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 GROUP BY hour
