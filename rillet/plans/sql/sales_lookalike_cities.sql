WITH n AS (SELECT lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS c, lower(trim(category)) AS k, count(*)::DOUBLE AS n
           FROM purchases WHERE city IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
     q AS (SELECT c, sum(n * n) AS q FROM n GROUP BY 1),
     s AS (SELECT a.c AS city_key, b.c AS similar_city, round(sum(a.n * b.n) / sqrt(any_value(qa.q) * any_value(qb.q)), 6) AS similarity
           FROM n a JOIN n b ON a.k = b.k AND a.c <> b.c JOIN q qa ON qa.c = a.c JOIN q qb ON qb.c = b.c GROUP BY 1, 2)
SELECT city_key, CAST(row_number() OVER (PARTITION BY city_key ORDER BY similarity DESC, similar_city) AS INTEGER) AS position,
       similar_city, similarity
FROM s QUALIFY position <= 5
