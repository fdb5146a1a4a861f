WITH k AS (
    SELECT lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country_key, year,
           max(total_consumption) FILTER (WHERE NOT isnan(total_consumption)) AS consumption
    FROM water_usage WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), r AS (
    SELECT year, list_sort(list(consumption)) AS xs, sum(consumption) AS total, count(*) AS n
    FROM k WHERE consumption >= 0 GROUP BY year
)
SELECT year, n AS n_countries,
       CASE WHEN total > 0 THEN list_sum(list_transform(xs, lambda x, i: (2 * i - n - 1) * x)) / (n * total) END AS gini,
       CASE WHEN total > 0 THEN list_min(list_filter(range(1, n + 1), lambda k: list_sum(xs[n - k + 1:n]) >= total / 2)) END AS n_for_half
FROM r
