-- Customers that order again, by month of their first order and months after it.
WITH days AS (
  SELECT o_custkey, substr(trim(o_orderdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10) AS d FROM order_heads
), months AS (
  SELECT DISTINCT o_custkey, date_trunc('month', CAST(try_strptime(d, '%Y-%m-%d') AS DATE)) AS m
  FROM days WHERE regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
    AND o_custkey IS NOT NULL
), firsts AS (
  SELECT o_custkey, min(m) AS first FROM months GROUP BY o_custkey
)
SELECT strftime(f.first, '%Y-%m') AS cohort, CAST(date_diff('month', f.first, m.m) AS INTEGER) AS months_after,
       count(*) AS customers, count(*) / any_value(s.n) AS share
FROM months m JOIN firsts f USING (o_custkey)
JOIN (SELECT first, count(*) AS n FROM firsts GROUP BY first) s ON s.first = f.first
GROUP BY f.first, date_diff('month', f.first, m.m)
