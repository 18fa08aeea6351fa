-- Size profile of the example lines per label.
WITH toks AS (
  SELECT line, regexp_split_to_array(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '[ \t\r\n]+') AS t FROM example_lines
),
ex AS (
  SELECT t[1] AS doc_id, t[2] AS label, list_transform(t[3:], lambda x: CAST(x AS BIGINT)) AS features,
    trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS tline
  FROM toks
  WHERE len(t) >= 2 AND t[1] <> ''
    AND coalesce(list_bool_and(list_transform(t[3:], lambda x: regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS BIGINT) IS NOT NULL)), true)
)
SELECT label, count(*) AS lines, CAST(min(len(features)) AS INTEGER) AS min_features,
  CAST(max(len(features)) AS INTEGER) AS max_features, avg(len(features)) AS avg_features,
  CAST(count(*) FILTER (WHERE len(features) = 0) AS BIGINT) AS empty
FROM ex GROUP BY label
