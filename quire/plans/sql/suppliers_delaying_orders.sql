-- Suppliers that were the only late one in orders shared with other suppliers.
WITH per AS (
  SELECT l_orderkey, l_suppkey,
         bool_or(coalesce(CASE WHEN regexp_matches(substr(trim(l_receiptdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l_receiptdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END
                          > CASE WHEN regexp_matches(substr(trim(l_commitdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l_commitdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END, false)) AS late
  FROM order_lines WHERE l_suppkey IS NOT NULL GROUP BY ALL
), blamed AS (
  SELECT l_orderkey, max(CASE WHEN late THEN l_suppkey END) AS l_suppkey
  FROM per GROUP BY l_orderkey HAVING count(*) > 1 AND count(*) FILTER (late) = 1
)
SELECT b.l_suppkey, any_value(s.s_name) AS s_name, count(*) AS orders
FROM blamed b LEFT JOIN suppliers s ON s.s_suppkey = b.l_suppkey
GROUP BY b.l_suppkey
