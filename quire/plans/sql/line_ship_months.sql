-- Ship month of every line.
SELECT l_orderkey, l_linenumber, (CASE WHEN length(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13))) >= 7 THEN substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 7) ELSE '0000-00' END) AS month FROM order_lines
