-- Top 5 orders by revenue shipped after 1995-03-15, placed before it.
WITH rev AS (
  SELECT o.o_orderkey, o.o_custkey, o.o_orderdate, o.o_shippriority, (CAST(sum((CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT)))) AS DOUBLE) / 10000.0) AS revenue
  FROM order_heads o JOIN order_lines l ON l.l_orderkey = o.o_orderkey
  WHERE (CASE WHEN regexp_matches(substr(trim(o.o_orderdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(o.o_orderdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END) < DATE '1995-03-15' AND (CASE WHEN regexp_matches(substr(trim(l.l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l.l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END) > DATE '1995-03-15'
  GROUP BY ALL
)
SELECT CASE WHEN c.c_custkey IS NULL THEN 'NA' ELSE c.c_name END AS c_name,
  r.o_orderkey, r.revenue, r.o_orderdate, r.o_shippriority
FROM rev r LEFT JOIN customers c ON r.o_custkey = c.c_custkey
ORDER BY r.revenue DESC, r.o_orderkey LIMIT 5
