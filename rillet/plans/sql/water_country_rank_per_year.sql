WITH c AS (
    SELECT year, country, max(total_consumption) AS consumption FROM water_usage
    WHERE country IS NOT NULL AND year IS NOT NULL AND total_consumption IS NOT NULL GROUP BY 1, 2
)
SELECT year, country, consumption, CAST(rank() OVER (PARTITION BY year ORDER BY consumption DESC) AS INTEGER) AS rank FROM c
