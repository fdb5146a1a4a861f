SELECT lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS city_key, CAST(count(*) AS BIGINT) AS n_sales,
       sum(amount) AS total_amount
FROM purchases GROUP BY 1
