-- Lines shipped on 1996-01-10 per customer nation.
SELECT n.n_nationkey, n.n_name, count(*) AS count
FROM order_lines l
  JOIN order_heads o ON l.l_orderkey = o.o_orderkey
  JOIN customers c ON o.o_custkey = c.c_custkey
  JOIN countries n ON c.c_nationkey = n.n_nationkey
WHERE (CASE WHEN regexp_matches(substr(trim(l.l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l.l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END) = DATE '1996-01-10'
GROUP BY ALL ORDER BY n.n_nationkey
