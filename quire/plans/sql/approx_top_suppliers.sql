-- The 10 suppliers with the most lines (exact counts).
SELECT l_suppkey, count(*) AS lines FROM order_lines
GROUP BY l_suppkey ORDER BY lines DESC, l_suppkey LIMIT 10
