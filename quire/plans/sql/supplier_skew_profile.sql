-- Share of order lines held by the top 1, 10 and 100 suppliers.
WITH counts AS (SELECT count(*) AS n FROM order_lines GROUP BY l_suppkey),
     placed AS (SELECT n, row_number() OVER (ORDER BY n DESC) AS place FROM counts)
SELECT top, CAST(sum(n) AS BIGINT) AS lines, sum(n) / (SELECT count(*) FROM order_lines) AS share
FROM (VALUES (1), (10), (100)) t(top) JOIN placed ON place <= top
GROUP BY top
