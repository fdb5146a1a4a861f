WITH m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, lower(trim(category)) AS k, count(*) AS n, sum(amount) AS r
           FROM purchases WHERE sale_date IS NOT NULL AND category IS NOT NULL AND NOT isnan(amount) GROUP BY 1, 2),
     t AS (SELECT month, sum(n) AS n FROM m GROUP BY 1),
     x AS (SELECT t1.month, k.k, t1.n AS a1, t0.n AS a0, coalesce(m1.n, 0) AS n1, coalesce(m1.r, 0) AS r1, coalesce(m0.n, 0) AS n0, coalesce(m0.r, 0) AS r0
           FROM t t1 JOIN t t0 ON t1.month = t0.month + INTERVAL 1 MONTH CROSS JOIN (SELECT DISTINCT k FROM m) k
           LEFT JOIN m m1 ON m1.month = t1.month AND m1.k = k.k LEFT JOIN m m0 ON m0.month = t0.month AND m0.k = k.k)
SELECT month, k AS category_key, r1 - r0 AS revenue_change, CASE WHEN n0 > 0 THEN (a1 - a0) * r0 / a0 ELSE 0 END AS volume_effect,
       CASE WHEN n0 > 0 THEN (n1 - n0 * a1 / a0) * r0 / n0 ELSE r1 END AS mix_effect, CASE WHEN n0 > 0 THEN r1 - n1 * r0 / n0 ELSE 0 END AS ticket_effect
FROM x WHERE n1 > 0 OR n0 > 0
