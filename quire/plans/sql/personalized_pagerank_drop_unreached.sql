-- Personalized PageRank of set 1 where unreached nodes drop out.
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
seeds AS (SELECT DISTINCT node FROM seed_nodes WHERE set_id = 1),
tele AS (SELECT node, 1.0 / (SELECT count(*) FROM seeds) AS t FROM seeds),
r0 AS MATERIALIZED (SELECT node, t AS rank FROM tele),
r1 AS MATERIALIZED (
  SELECT i.node, 0.85e0 * i.inflow + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(r.rank), 0.0) FROM r0 r JOIN verts v ON r.node = v.node WHERE v.deg = 0)) * coalesce(tl.t, 0.0) AS rank
  FROM (
    SELECT e.dst AS node, sum(r.rank / v.deg) AS inflow
    FROM r0 r JOIN verts v ON r.node = v.node AND v.deg > 0 JOIN edges e ON e.src = r.node
    GROUP BY e.dst
  ) i LEFT JOIN tele tl ON i.node = tl.node
),
r2 AS MATERIALIZED (
  SELECT i.node, 0.85e0 * i.inflow + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(r.rank), 0.0) FROM r1 r JOIN verts v ON r.node = v.node WHERE v.deg = 0)) * coalesce(tl.t, 0.0) AS rank
  FROM (
    SELECT e.dst AS node, sum(r.rank / v.deg) AS inflow
    FROM r1 r JOIN verts v ON r.node = v.node AND v.deg > 0 JOIN edges e ON e.src = r.node
    GROUP BY e.dst
  ) i LEFT JOIN tele tl ON i.node = tl.node
),
r3 AS MATERIALIZED (
  SELECT i.node, 0.85e0 * i.inflow + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(r.rank), 0.0) FROM r2 r JOIN verts v ON r.node = v.node WHERE v.deg = 0)) * coalesce(tl.t, 0.0) AS rank
  FROM (
    SELECT e.dst AS node, sum(r.rank / v.deg) AS inflow
    FROM r2 r JOIN verts v ON r.node = v.node AND v.deg > 0 JOIN edges e ON e.src = r.node
    GROUP BY e.dst
  ) i LEFT JOIN tele tl ON i.node = tl.node
),
r4 AS MATERIALIZED (
  SELECT i.node, 0.85e0 * i.inflow + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(r.rank), 0.0) FROM r3 r JOIN verts v ON r.node = v.node WHERE v.deg = 0)) * coalesce(tl.t, 0.0) AS rank
  FROM (
    SELECT e.dst AS node, sum(r.rank / v.deg) AS inflow
    FROM r3 r JOIN verts v ON r.node = v.node AND v.deg > 0 JOIN edges e ON e.src = r.node
    GROUP BY e.dst
  ) i LEFT JOIN tele tl ON i.node = tl.node
),
r5 AS MATERIALIZED (
  SELECT i.node, 0.85e0 * i.inflow + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(r.rank), 0.0) FROM r4 r JOIN verts v ON r.node = v.node WHERE v.deg = 0)) * coalesce(tl.t, 0.0) AS rank
  FROM (
    SELECT e.dst AS node, sum(r.rank / v.deg) AS inflow
    FROM r4 r JOIN verts v ON r.node = v.node AND v.deg > 0 JOIN edges e ON e.src = r.node
    GROUP BY e.dst
  ) i LEFT JOIN tele tl ON i.node = tl.node
),
r6 AS MATERIALIZED (
  SELECT i.node, 0.85e0 * i.inflow + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(r.rank), 0.0) FROM r5 r JOIN verts v ON r.node = v.node WHERE v.deg = 0)) * coalesce(tl.t, 0.0) AS rank
  FROM (
    SELECT e.dst AS node, sum(r.rank / v.deg) AS inflow
    FROM r5 r JOIN verts v ON r.node = v.node AND v.deg > 0 JOIN edges e ON e.src = r.node
    GROUP BY e.dst
  ) i LEFT JOIN tele tl ON i.node = tl.node
),
r7 AS MATERIALIZED (
  SELECT i.node, 0.85e0 * i.inflow + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(r.rank), 0.0) FROM r6 r JOIN verts v ON r.node = v.node WHERE v.deg = 0)) * coalesce(tl.t, 0.0) AS rank
  FROM (
    SELECT e.dst AS node, sum(r.rank / v.deg) AS inflow
    FROM r6 r JOIN verts v ON r.node = v.node AND v.deg > 0 JOIN edges e ON e.src = r.node
    GROUP BY e.dst
  ) i LEFT JOIN tele tl ON i.node = tl.node
),
r8 AS MATERIALIZED (
  SELECT i.node, 0.85e0 * i.inflow + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(r.rank), 0.0) FROM r7 r JOIN verts v ON r.node = v.node WHERE v.deg = 0)) * coalesce(tl.t, 0.0) AS rank
  FROM (
    SELECT e.dst AS node, sum(r.rank / v.deg) AS inflow
    FROM r7 r JOIN verts v ON r.node = v.node AND v.deg > 0 JOIN edges e ON e.src = r.node
    GROUP BY e.dst
  ) i LEFT JOIN tele tl ON i.node = tl.node
),
r9 AS MATERIALIZED (
  SELECT i.node, 0.85e0 * i.inflow + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(r.rank), 0.0) FROM r8 r JOIN verts v ON r.node = v.node WHERE v.deg = 0)) * coalesce(tl.t, 0.0) AS rank
  FROM (
    SELECT e.dst AS node, sum(r.rank / v.deg) AS inflow
    FROM r8 r JOIN verts v ON r.node = v.node AND v.deg > 0 JOIN edges e ON e.src = r.node
    GROUP BY e.dst
  ) i LEFT JOIN tele tl ON i.node = tl.node
),
r10 AS MATERIALIZED (
  SELECT i.node, 0.85e0 * i.inflow + ((1 - 0.85e0) + 0.85e0 * (SELECT coalesce(sum(r.rank), 0.0) FROM r9 r JOIN verts v ON r.node = v.node WHERE v.deg = 0)) * coalesce(tl.t, 0.0) AS rank
  FROM (
    SELECT e.dst AS node, sum(r.rank / v.deg) AS inflow
    FROM r9 r JOIN verts v ON r.node = v.node AND v.deg > 0 JOIN edges e ON e.src = r.node
    GROUP BY e.dst
  ) i LEFT JOIN tele tl ON i.node = tl.node
)
SELECT node, rank FROM r10
