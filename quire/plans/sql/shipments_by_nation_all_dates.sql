-- Lines per customer nation, all dates.
SELECT n.n_nationkey, n.n_name, count(*) AS count
FROM order_lines l
  JOIN order_heads o ON l.l_orderkey = o.o_orderkey
  JOIN customers c ON o.o_custkey = c.c_custkey
  JOIN countries n ON c.c_nationkey = n.n_nationkey
GROUP BY ALL ORDER BY n.n_nationkey
