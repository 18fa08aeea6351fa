-- Exact discounted revenue over all lines.
SELECT coalesce((CAST(sum((CAST(round(l_extendedprice * 100) AS BIGINT) * (100 - CAST(round(l_discount * 100) AS BIGINT)))) AS DOUBLE) / 10000.0), 0.0) AS total FROM order_lines
