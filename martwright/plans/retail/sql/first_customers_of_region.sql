SELECT c_custkey, c_name, n_name
FROM customer JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey
WHERE r_name = 'AMERICA'
ORDER BY c_name NULLS LAST, c_custkey
LIMIT 10
