-- Lines per kind of ship date text.
SELECT kind, count(*) AS count FROM (
  SELECT CASE
    WHEN l_shipdate IS NULL THEN 'null'
    WHEN (regexp_matches(l_shipdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(l_shipdate, '%Y-%m-%d') IS NOT NULL) THEN 'date'
    WHEN (regexp_matches(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), '%Y-%m-%d') IS NOT NULL) THEN 'padded'
    WHEN length(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13))) > 10 AND (regexp_matches(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') IS NOT NULL) THEN 'timed'
    WHEN regexp_matches(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), '^[0-9]{4}-[0-9]{2}$') THEN 'month'
    ELSE 'other' END AS kind
  FROM order_lines)
GROUP BY kind
