WITH c AS (
    SELECT year, country, max(total_consumption) AS consumption FROM water_usage
    WHERE country IS NOT NULL AND year IS NOT NULL AND total_consumption IS NOT NULL GROUP BY 1, 2
), n AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY consumption DESC, country COLLATE "binary") AS position FROM c
)
SELECT year, CAST(position AS INTEGER) AS position, country, consumption FROM n WHERE position <= 3
