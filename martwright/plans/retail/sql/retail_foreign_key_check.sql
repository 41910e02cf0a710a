WITH declared (constraint_name) AS (
    VALUES ('nation_region'), ('customer_nation'), ('supplier_nation'), ('order_customer'),
           ('line_order'), ('line_part'), ('line_supplier')
),
judged (constraint_name, target, found) AS (
    SELECT 'nation_region', n_regionkey,
           EXISTS (FROM region WHERE r_regionkey = n_regionkey)
    FROM nation
    UNION ALL
    SELECT 'customer_nation', c_nationkey,
           EXISTS (FROM nation WHERE n_nationkey = c_nationkey)
    FROM customer
    UNION ALL
    SELECT 'supplier_nation', s_nationkey,
           EXISTS (FROM nation WHERE n_nationkey = s_nationkey)
    FROM supplier
    UNION ALL
    SELECT 'order_customer', o_custkey,
           EXISTS (FROM customer WHERE c_custkey = o_custkey)
    FROM orders
    UNION ALL
    SELECT 'line_order', l_orderkey,
           EXISTS (FROM orders WHERE o_orderkey = l_orderkey)
    FROM lineitem
    UNION ALL
    SELECT 'line_part', l_partkey,
           EXISTS (FROM part WHERE p_partkey = l_partkey)
    FROM lineitem
    UNION ALL
    SELECT 'line_supplier', l_suppkey,
           EXISTS (FROM supplier WHERE s_suppkey = l_suppkey)
    FROM lineitem
)
SELECT constraint_name, count(found) AS child_rows, count(found) - count(target) AS null_keys,
       count(target) FILTER (NOT found) AS violations,
       count(DISTINCT target) FILTER (NOT found) AS missing_keys,
       violations = 0 AS holds
FROM declared LEFT JOIN judged USING (constraint_name)
GROUP BY constraint_name
