-- Ship months as known at their close and today; every close picks its current lines anew.
WITH dated AS (
  SELECT *, substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 7) AS text FROM order_lines
), lines AS (
  SELECT *, CASE WHEN regexp_matches(text, '^[0-9]{4}-(0[1-9]|1[0-2])$') THEN text END AS month FROM dated
), months AS (
  SELECT DISTINCT month, CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH AS closes FROM lines WHERE month IS NOT NULL
), at_close AS (
  SELECT m.month AS closing, l.* FROM months m JOIN lines l ON l.l_loaded_at < m.closes
  QUALIFY row_number() OVER (PARTITION BY m.month, l_orderkey, l_linenumber ORDER BY l_loaded_at DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_quantity DESC NULLS LAST, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST, l_shipinstruct DESC NULLS LAST, l_shipmode DESC NULLS LAST, l_comment DESC NULLS LAST) = 1
), today AS (
  SELECT * FROM lines
  QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_loaded_at DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_quantity DESC NULLS LAST, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST, l_shipinstruct DESC NULLS LAST, l_shipmode DESC NULLS LAST, l_comment DESC NULLS LAST) = 1
), closed AS (
  SELECT month, count(*) AS n, CAST(sum(CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT))) AS DOUBLE) / 10000.0 AS revenue FROM at_close WHERE month = closing GROUP BY month
), now AS (
  SELECT month, count(*) AS n, CAST(sum(CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT))) AS DOUBLE) / 10000.0 AS revenue FROM today WHERE month IS NOT NULL GROUP BY month
)
SELECT coalesce(c.month, n.month) AS month, coalesce(c.n, 0) AS closed_lines, coalesce(c.revenue, 0) AS closed_revenue,
       coalesce(n.n, 0) AS lines, coalesce(n.revenue, 0) AS revenue
FROM closed c FULL JOIN now n ON c.month = n.month
