-- The 20 customers with the most revenue.
WITH per_cust AS (
  SELECT o.o_custkey, (CAST(sum((CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT)))) AS DOUBLE) / 10000.0) AS revenue, count(DISTINCT o.o_orderkey) AS orders
  FROM order_lines l JOIN order_heads o ON l.l_orderkey = o.o_orderkey
  GROUP BY o.o_custkey
)
SELECT p.o_custkey, CASE WHEN c.c_custkey IS NULL THEN 'NA' ELSE c.c_name END AS c_name,
  p.revenue, p.orders
FROM per_cust p LEFT JOIN customers c ON p.o_custkey = c.c_custkey
ORDER BY p.revenue DESC, p.o_custkey LIMIT 20
