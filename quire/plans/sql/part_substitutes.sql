WITH p AS (SELECT p_partkey, p_type, round(p_retailprice * 100)::BIGINT AS cents FROM parts)
SELECT a.p_partkey, arg_min(b.p_partkey, struct_pack(d := abs(b.cents - a.cents), k := b.p_partkey)) AS substitute,
       arg_min(b.cents - a.cents, struct_pack(d := abs(b.cents - a.cents), k := b.p_partkey)) / 100.0 AS price_gap
FROM p a LEFT JOIN p b ON a.p_type = b.p_type AND a.p_partkey <> b.p_partkey
GROUP BY a.p_partkey
