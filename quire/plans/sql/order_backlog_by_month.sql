WITH ends AS (SELECT l_orderkey, max(CASE WHEN regexp_matches(left(trim(l_receiptdate, ' ' || chr(9) || chr(10) || chr(13)), 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(left(trim(l_receiptdate, ' ' || chr(9) || chr(10) || chr(13)), 10) AS DATE) END) AS stop FROM order_lines GROUP BY 1),
orders_open AS (
  SELECT CASE WHEN regexp_matches(left(trim(o_orderdate, ' ' || chr(9) || chr(10) || chr(13)), 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(left(trim(o_orderdate, ' ' || chr(9) || chr(10) || chr(13)), 10) AS DATE) END AS start, stop FROM order_heads JOIN ends ON o_orderkey = l_orderkey),
days AS (
  SELECT unnest(generate_series(start, stop - 1, INTERVAL 1 DAY))::DATE AS day FROM orders_open WHERE start < stop),
counts AS (SELECT day, count(*) AS n FROM days GROUP BY 1)
SELECT strftime(day, '%Y-%m') AS month, max(n) AS peak, min_by(day, struct_pack(a := -n, b := day)) AS peak_day
FROM counts GROUP BY 1
