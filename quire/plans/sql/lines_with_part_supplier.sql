-- Lines with part and supplier names.
SELECT l.l_orderkey, l.l_linenumber, l.l_partkey, p.p_name, l.l_suppkey, s.s_name
FROM order_lines l JOIN parts p ON l.l_partkey = p.p_partkey
  JOIN suppliers s ON l.l_suppkey = s.s_suppkey
