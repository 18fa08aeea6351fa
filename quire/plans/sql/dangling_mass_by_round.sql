-- Dead-end rank and total rank after each of 10 rounds.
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
nv AS MATERIALIZED (SELECT 1.0 / count(*) AS t FROM verts),
r0 AS MATERIALIZED (SELECT node, deg, (SELECT t FROM nv) AS rank FROM verts),
r1 AS MATERIALIZED (
  SELECT v.node, v.deg,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(rank), 0.0) FROM r0 WHERE deg = 0)) * (SELECT t FROM nv) AS rank
  FROM r0 v LEFT JOIN (
    SELECT e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r0 r ON e.src = r.node GROUP BY e.dst
  ) i ON v.node = i.dst
),
r2 AS MATERIALIZED (
  SELECT v.node, v.deg,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(rank), 0.0) FROM r1 WHERE deg = 0)) * (SELECT t FROM nv) AS rank
  FROM r1 v LEFT JOIN (
    SELECT e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r1 r ON e.src = r.node GROUP BY e.dst
  ) i ON v.node = i.dst
),
r3 AS MATERIALIZED (
  SELECT v.node, v.deg,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(rank), 0.0) FROM r2 WHERE deg = 0)) * (SELECT t FROM nv) AS rank
  FROM r2 v LEFT JOIN (
    SELECT e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r2 r ON e.src = r.node GROUP BY e.dst
  ) i ON v.node = i.dst
),
r4 AS MATERIALIZED (
  SELECT v.node, v.deg,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(rank), 0.0) FROM r3 WHERE deg = 0)) * (SELECT t FROM nv) AS rank
  FROM r3 v LEFT JOIN (
    SELECT e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r3 r ON e.src = r.node GROUP BY e.dst
  ) i ON v.node = i.dst
),
r5 AS MATERIALIZED (
  SELECT v.node, v.deg,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(rank), 0.0) FROM r4 WHERE deg = 0)) * (SELECT t FROM nv) AS rank
  FROM r4 v LEFT JOIN (
    SELECT e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r4 r ON e.src = r.node GROUP BY e.dst
  ) i ON v.node = i.dst
),
r6 AS MATERIALIZED (
  SELECT v.node, v.deg,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(rank), 0.0) FROM r5 WHERE deg = 0)) * (SELECT t FROM nv) AS rank
  FROM r5 v LEFT JOIN (
    SELECT e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r5 r ON e.src = r.node GROUP BY e.dst
  ) i ON v.node = i.dst
),
r7 AS MATERIALIZED (
  SELECT v.node, v.deg,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(rank), 0.0) FROM r6 WHERE deg = 0)) * (SELECT t FROM nv) AS rank
  FROM r6 v LEFT JOIN (
    SELECT e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r6 r ON e.src = r.node GROUP BY e.dst
  ) i ON v.node = i.dst
),
r8 AS MATERIALIZED (
  SELECT v.node, v.deg,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(rank), 0.0) FROM r7 WHERE deg = 0)) * (SELECT t FROM nv) AS rank
  FROM r7 v LEFT JOIN (
    SELECT e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r7 r ON e.src = r.node GROUP BY e.dst
  ) i ON v.node = i.dst
),
r9 AS MATERIALIZED (
  SELECT v.node, v.deg,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(rank), 0.0) FROM r8 WHERE deg = 0)) * (SELECT t FROM nv) AS rank
  FROM r8 v LEFT JOIN (
    SELECT e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r8 r ON e.src = r.node GROUP BY e.dst
  ) i ON v.node = i.dst
),
r10 AS MATERIALIZED (
  SELECT v.node, v.deg,
    0.85e0 * coalesce(i.inflow, 0.0) + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(rank), 0.0) FROM r9 WHERE deg = 0)) * (SELECT t FROM nv) AS rank
  FROM r9 v LEFT JOIN (
    SELECT e.dst, sum(r.rank / r.deg) AS inflow FROM edges e JOIN r9 r ON e.src = r.node GROUP BY e.dst
  ) i ON v.node = i.dst
)
SELECT CAST(0 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r0
UNION ALL
SELECT CAST(1 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r1
UNION ALL
SELECT CAST(2 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r2
UNION ALL
SELECT CAST(3 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r3
UNION ALL
SELECT CAST(4 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r4
UNION ALL
SELECT CAST(5 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r5
UNION ALL
SELECT CAST(6 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r6
UNION ALL
SELECT CAST(7 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r7
UNION ALL
SELECT CAST(8 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r8
UNION ALL
SELECT CAST(9 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r9
UNION ALL
SELECT CAST(10 AS INTEGER) AS round_no, coalesce(sum(CASE WHEN deg = 0 THEN rank ELSE 0.0 END), 0.0) AS dangling, sum(rank) AS total FROM r10
