-- Every line with its position in (order key, line number) order.
SELECT row_number() OVER (ORDER BY l_orderkey, l_linenumber, l_loaded_at) AS pos,
  l_orderkey, l_linenumber, l_loaded_at
FROM order_lines
