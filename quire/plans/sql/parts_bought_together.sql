-- For each part the five parts most often found in the same orders.
WITH bought AS (
  SELECT DISTINCT l_orderkey, l_partkey FROM order_lines WHERE l_partkey IS NOT NULL
), counts AS (
  SELECT a.l_partkey, b.l_partkey AS other_part, count(*) AS orders
  FROM bought a JOIN bought b ON a.l_orderkey = b.l_orderkey AND a.l_partkey <> b.l_partkey GROUP BY ALL
), ranked AS (
  SELECT l_partkey, CAST(row_number() OVER (PARTITION BY l_partkey ORDER BY orders DESC, other_part) AS INTEGER) AS pos,
         other_part, orders
  FROM counts
)
SELECT * FROM ranked WHERE pos <= 5
