-- Revenue after 1995-03-15 of orders placed before it.
SELECT o.o_orderkey, (CAST(sum((CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT)))) AS DOUBLE) / 10000.0) AS revenue, count(*) AS line_count
FROM order_heads o JOIN order_lines l ON l.l_orderkey = o.o_orderkey
WHERE (CASE WHEN regexp_matches(substr(trim(o.o_orderdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(o.o_orderdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END) < DATE '1995-03-15' AND (CASE WHEN regexp_matches(substr(trim(l.l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l.l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END) > DATE '1995-03-15'
GROUP BY o.o_orderkey
