-- Personalized PageRank of source set 1 after 10 rounds.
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
verts AS (SELECT node, CAST(sum(len(targets)) AS BIGINT) AS deg FROM recs GROUP BY node),
seeds AS (SELECT DISTINCT set_id, node FROM seed_nodes WHERE set_id = 1),
accepted AS (
  SELECT s.set_id, count(*) AS m FROM seeds s LEFT JOIN verts v ON s.node = v.node
  GROUP BY s.set_id HAVING count(*) = count(v.node)
),
r0 AS MATERIALIZED (
  SELECT a.set_id, v.node, v.deg, CASE WHEN s.node IS NULL THEN 0.0 ELSE 1.0 / a.m END AS t,
    CASE WHEN s.node IS NULL THEN 0.0 ELSE 1.0 / a.m END AS rank
  FROM accepted a CROSS JOIN verts v LEFT JOIN seeds s ON s.set_id = a.set_id AND s.node = v.node
),
r1 AS MATERIALIZED (
  SELECT v.set_id, v.node, v.deg, v.t,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * coalesce(dg.dang, 0.0)) * v.t AS rank
  FROM r0 v LEFT JOIN (
    SELECT r.set_id, e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r0 r ON e.src = r.node GROUP BY ALL
  ) i ON v.set_id = i.set_id AND v.node = i.dst
  LEFT JOIN (SELECT set_id, sum(rank) AS dang FROM r0 WHERE deg = 0 GROUP BY set_id) dg ON v.set_id = dg.set_id
),
r2 AS MATERIALIZED (
  SELECT v.set_id, v.node, v.deg, v.t,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * coalesce(dg.dang, 0.0)) * v.t AS rank
  FROM r1 v LEFT JOIN (
    SELECT r.set_id, e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r1 r ON e.src = r.node GROUP BY ALL
  ) i ON v.set_id = i.set_id AND v.node = i.dst
  LEFT JOIN (SELECT set_id, sum(rank) AS dang FROM r1 WHERE deg = 0 GROUP BY set_id) dg ON v.set_id = dg.set_id
),
r3 AS MATERIALIZED (
  SELECT v.set_id, v.node, v.deg, v.t,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * coalesce(dg.dang, 0.0)) * v.t AS rank
  FROM r2 v LEFT JOIN (
    SELECT r.set_id, e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r2 r ON e.src = r.node GROUP BY ALL
  ) i ON v.set_id = i.set_id AND v.node = i.dst
  LEFT JOIN (SELECT set_id, sum(rank) AS dang FROM r2 WHERE deg = 0 GROUP BY set_id) dg ON v.set_id = dg.set_id
),
r4 AS MATERIALIZED (
  SELECT v.set_id, v.node, v.deg, v.t,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * coalesce(dg.dang, 0.0)) * v.t AS rank
  FROM r3 v LEFT JOIN (
    SELECT r.set_id, e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r3 r ON e.src = r.node GROUP BY ALL
  ) i ON v.set_id = i.set_id AND v.node = i.dst
  LEFT JOIN (SELECT set_id, sum(rank) AS dang FROM r3 WHERE deg = 0 GROUP BY set_id) dg ON v.set_id = dg.set_id
),
r5 AS MATERIALIZED (
  SELECT v.set_id, v.node, v.deg, v.t,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * coalesce(dg.dang, 0.0)) * v.t AS rank
  FROM r4 v LEFT JOIN (
    SELECT r.set_id, e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r4 r ON e.src = r.node GROUP BY ALL
  ) i ON v.set_id = i.set_id AND v.node = i.dst
  LEFT JOIN (SELECT set_id, sum(rank) AS dang FROM r4 WHERE deg = 0 GROUP BY set_id) dg ON v.set_id = dg.set_id
),
r6 AS MATERIALIZED (
  SELECT v.set_id, v.node, v.deg, v.t,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * coalesce(dg.dang, 0.0)) * v.t AS rank
  FROM r5 v LEFT JOIN (
    SELECT r.set_id, e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r5 r ON e.src = r.node GROUP BY ALL
  ) i ON v.set_id = i.set_id AND v.node = i.dst
  LEFT JOIN (SELECT set_id, sum(rank) AS dang FROM r5 WHERE deg = 0 GROUP BY set_id) dg ON v.set_id = dg.set_id
),
r7 AS MATERIALIZED (
  SELECT v.set_id, v.node, v.deg, v.t,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * coalesce(dg.dang, 0.0)) * v.t AS rank
  FROM r6 v LEFT JOIN (
    SELECT r.set_id, e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r6 r ON e.src = r.node GROUP BY ALL
  ) i ON v.set_id = i.set_id AND v.node = i.dst
  LEFT JOIN (SELECT set_id, sum(rank) AS dang FROM r6 WHERE deg = 0 GROUP BY set_id) dg ON v.set_id = dg.set_id
),
r8 AS MATERIALIZED (
  SELECT v.set_id, v.node, v.deg, v.t,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * coalesce(dg.dang, 0.0)) * v.t AS rank
  FROM r7 v LEFT JOIN (
    SELECT r.set_id, e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r7 r ON e.src = r.node GROUP BY ALL
  ) i ON v.set_id = i.set_id AND v.node = i.dst
  LEFT JOIN (SELECT set_id, sum(rank) AS dang FROM r7 WHERE deg = 0 GROUP BY set_id) dg ON v.set_id = dg.set_id
),
r9 AS MATERIALIZED (
  SELECT v.set_id, v.node, v.deg, v.t,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * coalesce(dg.dang, 0.0)) * v.t AS rank
  FROM r8 v LEFT JOIN (
    SELECT r.set_id, e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r8 r ON e.src = r.node GROUP BY ALL
  ) i ON v.set_id = i.set_id AND v.node = i.dst
  LEFT JOIN (SELECT set_id, sum(rank) AS dang FROM r8 WHERE deg = 0 GROUP BY set_id) dg ON v.set_id = dg.set_id
),
r10 AS MATERIALIZED (
  SELECT v.set_id, v.node, v.deg, v.t,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * coalesce(dg.dang, 0.0)) * v.t AS rank
  FROM r9 v LEFT JOIN (
    SELECT r.set_id, e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r9 r ON e.src = r.node GROUP BY ALL
  ) i ON v.set_id = i.set_id AND v.node = i.dst
  LEFT JOIN (SELECT set_id, sum(rank) AS dang FROM r9 WHERE deg = 0 GROUP BY set_id) dg ON v.set_id = dg.set_id
)
SELECT node, rank FROM r10
