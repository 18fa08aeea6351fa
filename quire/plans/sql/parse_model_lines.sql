-- Typed model weights.
WITH models AS (
  SELECT CAST(model_id AS INTEGER) AS model_id,
    CAST(regexp_extract(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '^\(([+-]?[0-9]+),([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\)$', 1) AS BIGINT) AS feature,
    CAST(regexp_extract(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '^\(([+-]?[0-9]+),([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\)$', 2) AS DOUBLE) AS weight
  FROM model_lines WHERE regexp_matches(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '^\(([+-]?[0-9]+),([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\)$')
)
SELECT model_id, feature, weight FROM models
