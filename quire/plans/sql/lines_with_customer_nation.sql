-- Lines with customer and nation.
SELECT l.l_orderkey, l.l_linenumber, o.o_custkey, c.c_name, n.n_nationkey, n.n_name
FROM order_lines l
  JOIN order_heads o ON l.l_orderkey = o.o_orderkey
  JOIN customers c ON o.o_custkey = c.c_custkey
  JOIN countries n ON c.c_nationkey = n.n_nationkey
