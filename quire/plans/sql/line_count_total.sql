-- Number of order-line rows.
SELECT count(*) AS answer FROM order_lines
