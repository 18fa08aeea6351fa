-- Lines, revenue and share of lines per supplier.
SELECT l.l_suppkey, s.s_name, count(*) AS lines, (CAST(sum((CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT)))) AS DOUBLE) / 10000.0) AS revenue,
  count(*) / (SELECT count(*) FROM order_lines) AS share
FROM order_lines l LEFT JOIN suppliers s ON l.l_suppkey = s.s_suppkey
GROUP BY l.l_suppkey, s.s_name
