-- Distinct well-formed adjacency records.
WITH toks AS (
  SELECT line, list_filter(regexp_split_to_array(regexp_replace(line, '\r$', ''), '\t+'), lambda x: x <> '') AS t
  FROM link_lines
),
recs AS (
  SELECT DISTINCT CAST(t[1] AS BIGINT) AS node, list_transform(t[2:], lambda x: CAST(x AS BIGINT)) AS targets
  FROM toks
  WHERE len(t) > 0
    AND list_bool_and(list_transform(t, lambda x: regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
),
edges AS (SELECT node AS src, unnest(targets) AS dst FROM recs),
verts AS (SELECT node, CAST(sum(len(targets)) AS BIGINT) AS deg FROM recs GROUP BY node)
SELECT node, targets FROM recs
