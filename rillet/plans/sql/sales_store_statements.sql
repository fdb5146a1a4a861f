SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS city_key,
       count(*) AS n_sales, sum(amount) FILTER (NOT isnan(amount)) AS revenue, coalesce(sum(amount) FILTER (amount < 0), 0) AS refunded
FROM purchases GROUP BY 1, 2
