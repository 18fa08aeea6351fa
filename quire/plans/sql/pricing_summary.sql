-- Pricing totals and means per flag and status, lines shipped on 1996-01-10.
SELECT l_returnflag, l_linestatus,
  CAST(sum(l_quantity) AS DOUBLE) AS sum_qty,
  (CAST(sum(CAST(round(l_extendedprice * 100) AS BIGINT)) AS DOUBLE) / 100.0) AS sum_base_price,
  (CAST(sum((CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT)))) AS DOUBLE) / 10000.0) AS sum_disc_price,
  (CAST(sum(((CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT))) * (100 + CAST(round(l_tax * 100) AS BIGINT)))) AS DOUBLE) / 1000000.0) AS sum_charge,
  sum(l_quantity) / count(*) AS avg_qty,
  (CAST(sum(CAST(round(l_extendedprice * 100) AS BIGINT)) AS DOUBLE) / 100.0) / count(*) AS avg_price,
  (CAST(sum(CAST(round(l_discount * 100) AS BIGINT)) AS DOUBLE) / 100.0) / count(*) AS avg_disc,
  count(*) AS count_order
FROM order_lines
WHERE (CASE WHEN regexp_matches(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END) = DATE '1996-01-10'
GROUP BY l_returnflag, l_linestatus
