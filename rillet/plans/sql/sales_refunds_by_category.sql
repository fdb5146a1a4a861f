SELECT category, CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS n_refunds,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS refund_total,
       count(*) FILTER (WHERE amount < 0) / count(*) AS refund_rate
FROM purchases WHERE amount IS NOT NULL GROUP BY category
