-- Lines by days between ship day and arrival.
SELECT bucket, count(*) AS lines, CAST(max(lag) AS INTEGER) AS max_lag FROM (
  SELECT date_diff('day', (CASE WHEN regexp_matches(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END), CAST(l_loaded_at AS DATE)) AS lag,
    CASE WHEN date_diff('day', (CASE WHEN regexp_matches(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END), CAST(l_loaded_at AS DATE)) IS NULL THEN 'no ship day' WHEN date_diff('day', (CASE WHEN regexp_matches(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END), CAST(l_loaded_at AS DATE)) < 0 THEN 'early'
      WHEN date_diff('day', (CASE WHEN regexp_matches(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END), CAST(l_loaded_at AS DATE)) <= 3 THEN '0-3' WHEN date_diff('day', (CASE WHEN regexp_matches(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END), CAST(l_loaded_at AS DATE)) <= 30 THEN '4-30' WHEN date_diff('day', (CASE WHEN regexp_matches(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(substr(trim(l_shipdate, ' ' || chr(9) || chr(10) || chr(13)), 1, 10), '%Y-%m-%d') AS DATE) END), CAST(l_loaded_at AS DATE)) <= 400 THEN '31-400'
      ELSE 'over 400' END AS bucket
  FROM order_lines)
GROUP BY bucket
