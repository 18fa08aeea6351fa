-- Part and supplier names of the 20 lowest lines shipped on 1996-01-10.
SELECT l.l_orderkey, p.p_name, s.s_name
FROM order_lines l JOIN parts p ON l.l_partkey = p.p_partkey
  JOIN suppliers s ON l.l_suppkey = s.s_suppkey
WHERE (CASE WHEN regexp_matches(substr(trim(l.l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l.l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END) = DATE '1996-01-10'
ORDER BY l.l_orderkey NULLS FIRST, p.p_name COLLATE C NULLS FIRST, s.s_name COLLATE C NULLS FIRST
LIMIT 20
