SELECT n_regionkey, n_nationkey, month, count(*) AS lines,
       sum(l_extendedprice * (1 - l_discount)) AS revenue, count(DISTINCT o_custkey) AS customers
FROM (SELECT *, CASE WHEN length(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13))) >= 7
                     THEN left(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 7) ELSE '0000-00' END AS month
      FROM order_lines)
JOIN order_heads ON l_orderkey = o_orderkey JOIN customers ON o_custkey = c_custkey
JOIN countries ON c_nationkey = n_nationkey
GROUP BY GROUPING SETS ((), (n_regionkey), (n_regionkey, n_nationkey), (month), (month, n_regionkey),
                        (month, n_regionkey, n_nationkey))
HAVING count(*) > 0
