-- Lines whose order, part or supplier is missing.
SELECT l.l_orderkey, l.l_linenumber,
  o.o_orderkey IS NULL AS missing_order, p.p_partkey IS NULL AS missing_part,
  s.s_suppkey IS NULL AS missing_supplier
FROM order_lines l
  LEFT JOIN order_heads o ON l.l_orderkey = o.o_orderkey
  LEFT JOIN parts p ON l.l_partkey = p.p_partkey
  LEFT JOIN suppliers s ON l.l_suppkey = s.s_suppkey
WHERE o.o_orderkey IS NULL OR p.p_partkey IS NULL OR s.s_suppkey IS NULL
