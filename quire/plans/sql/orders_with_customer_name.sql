-- Orders with customer name or NA.
SELECT o.o_orderkey, o.o_custkey,
  CASE WHEN c.c_custkey IS NULL THEN 'NA' ELSE c.c_name END AS c_name
FROM order_heads o LEFT JOIN customers c ON o.o_custkey = c.c_custkey
