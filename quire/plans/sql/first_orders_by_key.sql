-- The 20 orders with the smallest keys.
SELECT o_orderkey, o_custkey, o_orderdate FROM order_heads
ORDER BY o_orderkey LIMIT 20
