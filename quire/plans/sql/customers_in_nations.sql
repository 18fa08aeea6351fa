-- Customers of CANADA and UNITED STATES.
SELECT c.c_custkey, c.c_name, n.n_nationkey, n.n_name
FROM customers c JOIN countries n ON c.c_nationkey = n.n_nationkey
WHERE n.n_name IN ('CANADA', 'UNITED STATES')
