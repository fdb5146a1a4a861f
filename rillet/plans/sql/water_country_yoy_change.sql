WITH c AS (
    SELECT country, year, avg(total_consumption) AS consumption FROM water_usage
    WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
)
SELECT a.country, a.year, a.consumption, b.consumption AS prev_consumption, a.consumption - b.consumption AS change,
       CASE WHEN b.consumption <> 0 THEN (a.consumption - b.consumption) / b.consumption * 100 END AS pct_change
FROM c a LEFT JOIN c b ON a.country = b.country AND b.year = a.year - 1
