SELECT CAST(count(*) AS BIGINT) AS n_rows FROM purchases
