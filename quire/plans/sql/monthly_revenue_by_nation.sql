-- Lines and revenue per customer nation and ship month.
SELECT n.n_nationkey, n.n_name, (CASE WHEN length(trim(l.l_shipdate, ' ' || chr(9) || chr(10) || chr(13))) >= 7 THEN substr(trim(l.l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 7) ELSE '0000-00' END) AS month,
  count(*) AS lines, (CAST(sum((CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT)))) AS DOUBLE) / 10000.0) AS revenue
FROM order_lines l
  JOIN order_heads o ON l.l_orderkey = o.o_orderkey
  JOIN customers c ON o.o_custkey = c.c_custkey
  JOIN countries n ON c.c_nationkey = n.n_nationkey
GROUP BY ALL
