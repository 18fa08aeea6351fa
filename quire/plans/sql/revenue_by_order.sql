-- Exact discounted revenue per order key.
SELECT l_orderkey, (CAST(sum((CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT)))) AS DOUBLE) / 10000.0) AS revenue
FROM order_lines GROUP BY l_orderkey
