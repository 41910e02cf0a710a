WITH nodes AS (
    SELECT node_labels,
           coalesce(array_to_string(list_sort(list_distinct(node_labels)), ':'), '') AS label_set
    FROM lodging_graph
    WHERE kind = 'node'
)
SELECT 'all' AS node_scope, label_set, count(*) AS node_count FROM nodes GROUP BY label_set
UNION ALL
SELECT 'Host', label_set, count(*)
FROM nodes
WHERE list_contains(node_labels, 'Host')
GROUP BY label_set
