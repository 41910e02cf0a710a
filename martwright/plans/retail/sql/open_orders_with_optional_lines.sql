SELECT o_orderkey, o_custkey, l_linenumber, l_partkey, l_suppkey, l_orderkey IS NOT NULL AS has_line
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_orderstatus = 'O'
