-- Order lines per return flag and line status.
SELECT l_returnflag, l_linestatus, count(*) AS count
FROM order_lines GROUP BY l_returnflag, l_linestatus
