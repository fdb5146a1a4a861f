WITH per AS (
    SELECT category, CAST(count(*) AS BIGINT) AS n_rows FROM purchases WHERE category IS NOT NULL GROUP BY category
), keyed AS (
    SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category_key, category, n_rows FROM per
)
SELECT category_key, category, n_rows FROM keyed
WHERE category_key IN (SELECT category_key FROM keyed GROUP BY 1 HAVING count(*) >= 2)
