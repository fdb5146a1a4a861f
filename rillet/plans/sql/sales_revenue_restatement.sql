WITH parsed AS (
    SELECT line, landed_at, string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS fields
    FROM purchase_lines
), sales AS (
    SELECT line, min(CAST(timezone('UTC', landed_at) AS DATE)) AS landed,
           any_value(CASE WHEN regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fields[1] AS DATE) END) AS sale_date,
           any_value(TRY_CAST(regexp_replace(regexp_replace(fields[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE)) AS amount
    FROM parsed
    WHERE len(fields) >= 6 AND regexp_full_match(fields[5], '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?[\x00-\x20]*')
    GROUP BY line
), lags AS (
    SELECT sale_date, CAST(landed - sale_date AS INTEGER) AS lag_days, count(*) AS n_landed, sum(amount) AS revenue_landed
    FROM sales WHERE sale_date IS NOT NULL AND isfinite(amount) GROUP BY ALL
)
SELECT *, sum(revenue_landed) OVER (PARTITION BY sale_date ORDER BY lag_days) AS revenue_to_date,
       CASE WHEN round(sum(revenue_landed) OVER (PARTITION BY sale_date), 2) <> 0
            THEN sum(revenue_landed) OVER (PARTITION BY sale_date ORDER BY lag_days) / sum(revenue_landed) OVER (PARTITION BY sale_date) END AS share_known
FROM lags
