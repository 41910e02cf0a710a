SELECT one.c_custkey AS first_custkey, other.c_custkey AS second_custkey,
       one.c_mktsegment AS first_segment, c_nationkey AS nationkey
FROM customer AS one JOIN customer AS other USING (c_nationkey)
WHERE one.c_custkey != other.c_custkey
ORDER BY first_custkey DESC, second_custkey
LIMIT 10
