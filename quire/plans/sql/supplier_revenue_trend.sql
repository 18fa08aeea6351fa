WITH daily AS MATERIALIZED (
  SELECT l_suppkey, CASE WHEN regexp_matches(left(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(left(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 10) AS DATE) END AS ship_day, sum(l_extendedprice * (1 - l_discount)) AS revenue
  FROM order_lines GROUP BY 1, 2)
SELECT a.l_suppkey, a.ship_day, a.revenue,
       sum(b.revenue) FILTER (b.ship_day > a.ship_day - 30) AS last_30,
       coalesce(sum(b.revenue) FILTER (b.ship_day <= a.ship_day - 30), 0) AS before_30
FROM daily a JOIN daily b ON a.l_suppkey = b.l_suppkey AND b.ship_day BETWEEN a.ship_day - 59 AND a.ship_day
GROUP BY a.l_suppkey, a.ship_day, a.revenue
