WITH fields AS (
  SELECT ts, unnest(json_keys(props)) AS field, props FROM events
  WHERE CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END),
typed AS (
  SELECT ts, field, json_type(json_extract(props, '$."' || field || '"')) AS t FROM fields)
SELECT field,
       CASE WHEN t IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'integer' WHEN t = 'DOUBLE' THEN 'decimal' WHEN t = 'VARCHAR' THEN 'text'
            ELSE lower(t) END AS type,
       count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM typed GROUP BY ALL
