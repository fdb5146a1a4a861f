WITH r AS (SELECT * FROM purchases WHERE category IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT category, avg(amount) AS m, stddev_pop(amount) AS sd FROM r GROUP BY category)
SELECT r.category, r.sale_date, r.city, r.amount, (r.amount - s.m) / s.sd AS z
FROM r JOIN s USING (category) WHERE s.sd > 0 AND abs(r.amount - s.m) > 3 * s.sd
