-- Lines shipped on 1996-01-10.
SELECT * FROM order_lines WHERE (CASE WHEN regexp_matches(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END) = DATE '1996-01-10'
