-- Top 20 spam and ham features of each model.
WITH models AS (
  SELECT CAST(model_id AS INTEGER) AS model_id,
    CAST(regexp_extract(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '^\(([+-]?[0-9]+),([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\)$', 1) AS BIGINT) AS feature,
    CAST(regexp_extract(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '^\(([+-]?[0-9]+),([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\)$', 2) AS DOUBLE) AS weight
  FROM model_lines WHERE regexp_matches(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '^\(([+-]?[0-9]+),([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\)$')
)
SELECT model_id, 'spam' AS direction, CAST(row_number() OVER (PARTITION BY model_id ORDER BY weight DESC, feature) AS INTEGER) AS pos, feature, weight
FROM models QUALIFY pos <= 20
UNION ALL
SELECT model_id, 'ham', CAST(row_number() OVER (PARTITION BY model_id ORDER BY weight, feature) AS INTEGER) AS pos, feature, weight
FROM models QUALIFY pos <= 20
