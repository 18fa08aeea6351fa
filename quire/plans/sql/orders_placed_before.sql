-- Orders placed before 1995-03-15.
SELECT o_orderkey, o_custkey, o_orderdate FROM order_heads
WHERE (CASE WHEN regexp_matches(substr(trim(o_orderdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(o_orderdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END) < DATE '1995-03-15'
