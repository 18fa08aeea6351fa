-- Adjacency lines with a token that is not an integer.
SELECT line FROM (
  SELECT line, list_filter(regexp_split_to_array(regexp_replace(line, '\r$', ''), '\t+'), lambda x: x <> '') AS t
  FROM link_lines
)
WHERE len(t) > 0
  AND NOT list_bool_and(list_transform(t, lambda x: regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
