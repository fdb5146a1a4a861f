WITH d AS (SELECT lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS city_key, sale_date,
                  round(coalesce(sum(amount) FILTER (NOT isnan(amount)), 0), 6) AS revenue
           FROM purchases WHERE city IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2),
     c AS (SELECT city_key, CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM d GROUP BY 1),
     f AS (SELECT city_key, sale_date, coalesce(revenue, 0) AS revenue FROM c LEFT JOIN d USING (city_key, sale_date)),
     w AS (SELECT *, count(*) OVER b AS n, avg(revenue) OVER b AS level, stddev_pop(revenue) OVER b AS spread,
                  min(revenue) OVER b < max(revenue) OVER b AS varies
           FROM f WINDOW b AS (PARTITION BY city_key ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT city_key, sale_date, revenue, level, (revenue - level) / spread AS deviation
FROM w WHERE n = 28 AND varies AND abs(revenue - level) > 3 * spread
